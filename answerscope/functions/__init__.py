"""Column expressions built only from Spark built-in functions."""
