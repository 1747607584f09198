"""Readers and writers for the fleet tables and their exchange formats."""
