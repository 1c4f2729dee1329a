"""Batch jobs that compose operators for indexing, search, auditing and model training."""
