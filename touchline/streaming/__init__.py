"""Structured Streaming jobs over fixture fetches."""
