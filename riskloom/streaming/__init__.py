"""Structured Streaming queries over incoming payments."""
