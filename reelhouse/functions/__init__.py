"""Column expressions for cleansing, parsing and exact arithmetic, using only Spark built-in functions."""
