"""Operators that prepare patient histories as code sequences for a sequence model."""
