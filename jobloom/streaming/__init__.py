"""Structured Streaming jobs. All of them may be stopped at any point and restarted."""
