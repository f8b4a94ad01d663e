"""Structured Streaming jobs over landed files and delivered messages."""
