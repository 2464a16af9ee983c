"""Structured Streaming jobs over newly landed files and objects."""
