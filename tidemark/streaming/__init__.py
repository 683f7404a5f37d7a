"""Structured Streaming jobs over arriving backup lines, file listings and delta requests."""
