"""Structured Streaming jobs over the statement inbox."""
