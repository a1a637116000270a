"""Sinks for text files, incrementally written tables, the offset store and the console."""
