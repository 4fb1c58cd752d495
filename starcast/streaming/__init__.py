"""Structured Streaming jobs for the rating feed and incoming scoring requests."""
