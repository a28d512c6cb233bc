"""Structured Streaming jobs over evaluation submissions."""
