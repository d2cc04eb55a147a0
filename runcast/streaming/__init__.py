"""Structured Streaming jobs that update results incrementally as logs arrive."""
