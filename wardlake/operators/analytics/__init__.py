"""Reports, cohorts and prediction labels derived from the clinical tables."""
