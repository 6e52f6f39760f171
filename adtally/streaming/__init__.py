"""Structured Streaming queries that keep tables up to date and can be stopped and restarted at any time."""
