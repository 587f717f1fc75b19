"""Column expressions for money, dates and type conversion."""
