"""Column -> Column helpers built only from Spark's built-in functions, so
they stay inside whole-stage code generation."""
