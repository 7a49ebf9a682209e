"""Structured Streaming jobs over arriving dump lines."""
