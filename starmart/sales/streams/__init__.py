"""Structured Streaming jobs that process sales files from a landing directory."""
