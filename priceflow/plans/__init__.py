"""Warehouse fact and dimension tables, each defined as a DataFrame transformation."""
