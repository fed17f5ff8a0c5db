"""Data-quality checks that return violations, and profiles that summarize the data."""
