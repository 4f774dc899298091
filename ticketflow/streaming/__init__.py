"""Structured Streaming jobs over sale files as they arrive."""
