"""Jobs that ingest landed FHIR bundles into tables."""
