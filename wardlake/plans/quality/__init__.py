"""Jobs that run data quality checks on the stored clinical tables."""
