"""Jobs that assess disclosure risk and anonymize a research extract."""
