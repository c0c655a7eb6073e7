"""Structured Streaming jobs over reading uploads."""
