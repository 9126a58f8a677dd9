"""Structured Streaming jobs over the arriving ballot records."""
