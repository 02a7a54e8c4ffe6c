"""Structured Streaming jobs: news link discovery, topic collection and the weather series."""
