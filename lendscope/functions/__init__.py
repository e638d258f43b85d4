"""Column expressions for parsing, cleaning and converting individual values."""
