"""Jobs that publish results to the warehouse, the dashboards and the public site."""
