"""Structured Streaming forms of the callback and ledger jobs.

Streams read folders of Parquet files as they arrive, are checkpointed below
a caller-given folder, and use ``availableNow`` triggers so a scheduled run
processes everything new and stops; a restart resumes from the checkpoint.
"""
