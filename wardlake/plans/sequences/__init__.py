"""Jobs that prepare patient histories for a sequence model."""
