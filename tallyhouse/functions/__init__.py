"""Column expressions: they take columns and return a column, and never run a job."""
