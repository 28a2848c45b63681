"""Resumable Structured Streaming jobs that incrementally update a table."""
