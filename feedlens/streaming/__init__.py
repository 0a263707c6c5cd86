"""Structured Streaming jobs over the post topic."""
