"""Structured Streaming queries that can be stopped and restarted at any time."""
