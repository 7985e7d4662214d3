"""Column expressions: each takes and returns ``Column`` objects built from
Spark's built-in functions, so they run inside whole-stage code generation."""
