"""Column expressions for tokenization, pair and offset serialization, and timestamp arithmetic."""
