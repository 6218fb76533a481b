"""Structured Streaming jobs over arriving API responses."""
