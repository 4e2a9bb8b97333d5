"""Column expressions for text, JSON, time and checked arithmetic."""
