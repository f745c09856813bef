WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS medication_id, patient_id, encounter_id, r ->> '$.medicationCodeableConcept.text' AS medication_text,
       times[1] AS started_at, times[2] AS ended_at, file_path AS file_source,
       r ->> '$.medicationCodeableConcept.coding[0].code' AS code
FROM entries WHERE resource_type = 'MedicationRequest'
QUALIFY NOT bool_or(id IS NULL OR patient_id IS NULL OR medication_text IS NULL) OVER (PARTITION BY landing_date)
