"""Structured Streaming jobs that update stored tables with exactly-once semantics.

Each job takes streaming DataFrames, for example from `sources.tables.read_stream`, and an output
directory, and returns a `StreamHandle` for the running query. Restarting a job with the same
directory resumes it. Late data is always processed, so no job sets a watermark.
"""
