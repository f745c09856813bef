"""Jobs that write versioned clinical tables and query their snapshot history."""
