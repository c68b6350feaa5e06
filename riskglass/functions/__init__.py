"""Column expressions and SQL fragments shared by the operators."""
