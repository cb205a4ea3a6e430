"""Column expressions, plus small numeric recurrences that have no built-in Spark equivalent."""
