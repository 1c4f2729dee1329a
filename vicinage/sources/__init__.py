"""Readers and writers for Parquet tables, source files, databases, dumps and model weights."""
