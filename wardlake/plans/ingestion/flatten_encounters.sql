WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS encounter_id, patient_id, r ->> '$.status' AS status, r ->> '$.class.code' AS class_code,
       NULL::VARCHAR AS class_display, times[1] AS period_start, times[2] AS period_end, file_path AS file_source
FROM entries WHERE resource_type = 'Encounter'
