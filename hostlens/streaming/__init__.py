"""Structured Streaming jobs that incrementally update tables and can be safely stopped and restarted."""
