"""Column expressions for dates and code decoding."""
