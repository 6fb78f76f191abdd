"""Structured Streaming jobs that update tables from a folder with exactly-once semantics."""
