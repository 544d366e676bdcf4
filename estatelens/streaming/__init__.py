"""Structured Streaming jobs over arriving home-sale records."""
