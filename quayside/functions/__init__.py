"""Column expressions for text, typed values and paths."""
