"""Column expressions over text, vectors and service responses."""
