"""Column expressions for parsing and cleaning individual values and lines."""
