"""Column expressions that use only built-in Spark functions, so they stay eligible for code generation."""
