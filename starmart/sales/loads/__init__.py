"""Initial and incremental loads of the sales star schema."""
