"""Structured Streaming jobs over arriving run requests."""
