"""Structured Streaming jobs over arriving passengers and prediction uploads."""
