"""Column expressions that do not require a shuffle."""
