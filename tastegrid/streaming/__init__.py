"""Structured Streaming queries that keep stored tables up to date."""
