"""Structured Streaming jobs over the landing log."""
