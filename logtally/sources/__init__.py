"""Readers for tables, text files, line streams and message logs."""
