"""Structured Streaming jobs that can be restarted after a shutdown or failure."""
