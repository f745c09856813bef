WITH used (table_name, key_column, missing_key) AS (
    SELECT 'encounters', 'patient_id', patient_id FROM encounters
    UNION ALL SELECT 'conditions', 'patient_id', patient_id FROM conditions
    UNION ALL SELECT 'observations', 'patient_id', patient_id FROM observations
    UNION ALL SELECT 'clinical_procedures', 'patient_id', patient_id FROM clinical_procedures
    UNION ALL SELECT 'conditions', 'encounter_id', encounter_id FROM conditions
    UNION ALL SELECT 'observations', 'encounter_id', encounter_id FROM observations
), known (key_column, missing_key) AS (
    SELECT 'patient_id', patient_id FROM patients UNION ALL SELECT 'encounter_id', encounter_id FROM encounters
)
SELECT table_name, key_column, missing_key, count(*) AS row_count
FROM used ANTI JOIN known USING (key_column, missing_key) WHERE missing_key IS NOT NULL GROUP BY ALL
