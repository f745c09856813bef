SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'clinical_procedures', count(*) FROM clinical_procedures
