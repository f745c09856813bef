"""Validation of draft disease modules (JSON state machines) and their trial run logs."""
