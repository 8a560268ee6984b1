"""Column expressions and a few scalar functions that Spark does not provide."""
