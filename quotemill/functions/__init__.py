"""Column expressions for tokenization, the input line format and the report formats."""
