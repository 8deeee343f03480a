"""Column expressions: exact arithmetic, business dates and CSV fields."""
