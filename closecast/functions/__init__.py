"""Column expressions for string parsing, numbers and dates, plus period arithmetic."""
