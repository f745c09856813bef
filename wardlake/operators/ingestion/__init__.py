"""Parse, validate and load landed FHIR bundles into the clinical tables."""
