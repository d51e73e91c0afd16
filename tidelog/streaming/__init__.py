"""Structured Streaming jobs over landed files and topics."""
