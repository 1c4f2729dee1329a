"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`, to which the caller adds a
checkpoint and a trigger. Micro-batch processing is idempotent, so a job that stops at any point
resumes from its checkpoint without losing or duplicating rows.
"""
