"""Structured Streaming jobs over the opportunity change log."""
