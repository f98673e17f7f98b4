"""Structured Streaming jobs: the continuously merged panel and score monitoring."""
