"""Structured Streaming jobs over files that keep arriving in a folder."""
