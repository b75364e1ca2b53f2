"""Structured Streaming jobs over the feed of new and revised documents."""
