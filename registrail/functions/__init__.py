"""Column expressions for text, timestamps, JSON values and SQL statements."""
