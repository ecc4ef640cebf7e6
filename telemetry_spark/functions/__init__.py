"""Column expressions and filter helpers shared by the operators."""
