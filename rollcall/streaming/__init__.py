"""Structured Streaming jobs that incrementally update tables as reports land in a folder."""
