"""Structured Streaming jobs that update lake tables as files and messages arrive."""
