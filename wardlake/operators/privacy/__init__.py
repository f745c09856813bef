"""Measure disclosure risk and protect records with bucketing, slicing and noise."""
