"""General-purpose, corpus-agnostic DataFrame operators."""
