"""Structured Streaming forms of the feed load and its monitors."""
