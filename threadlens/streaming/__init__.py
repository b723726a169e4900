"""Structured Streaming versions of the main analyses."""
