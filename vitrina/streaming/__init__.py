"""Structured Streaming jobs over landed product captures."""
