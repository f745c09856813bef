WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS condition_id, patient_id, encounter_id, r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       code_text AS condition_text, file_path AS file_source, code
FROM entries WHERE resource_type = 'Condition'
