"""Data sources and sinks: landed files, Parquet datasets, versioned tables and scratch space."""
