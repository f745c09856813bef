WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS procedure_id, patient_id, code_text AS procedure_text, times[1] AS procedure_date,
       file_path AS file_source, code
FROM entries WHERE resource_type = 'Procedure'
