"""Structured Streaming jobs over the change logs."""
