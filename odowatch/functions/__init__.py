"""Column expressions for the exception rule, reporting periods, timestamps and formatting."""
