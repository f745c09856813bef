"""Jobs that validate draft disease modules."""
