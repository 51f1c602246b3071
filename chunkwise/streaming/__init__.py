"""Incremental ingest of newly landed CSV files with Structured Streaming."""
