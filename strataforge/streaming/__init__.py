"""Structured Streaming jobs over usage events."""
