"""Column expressions for string parsing, exact arithmetic and document field extraction."""
