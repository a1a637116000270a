"""Word counts over files, line streams and partitioned logs, with offset tracking."""

__version__ = "0.1.0"
