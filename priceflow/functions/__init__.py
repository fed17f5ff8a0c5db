"""Column expressions for dates, percentages, text, JSON and locale-specific parsing."""
