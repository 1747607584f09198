"""Column expressions: arrays, stamps, text, time and JSON helpers."""
