"""Reports for dashboards and shop owners, computed in batch across all regions, products or requests."""
