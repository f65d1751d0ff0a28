"""File-arrival driven merges with Structured Streaming."""
