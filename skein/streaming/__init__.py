"""Structured Streaming runners over the topic store."""
