"""Structured Streaming jobs that apply exactly-once table updates, however late data arrives."""
