"""Structured Streaming jobs over arriving raw lines."""
