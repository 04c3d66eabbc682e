"""Structured Streaming jobs over landed order lines."""
