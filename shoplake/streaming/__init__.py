"""Structured Streaming jobs over landed checkout files."""
