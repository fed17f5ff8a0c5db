"""Parquet table sinks with atomic commits: append, upsert by key, or publish as a set."""
