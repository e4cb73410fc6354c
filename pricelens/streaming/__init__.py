"""Structured Streaming jobs over pages arriving in a landing folder."""
