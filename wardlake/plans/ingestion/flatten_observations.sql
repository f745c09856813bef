WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS observation_id, patient_id, encounter_id, code_text AS observation_text,
       coalesce(r ->> '$.valueQuantity.value', r ->> '$.valueCodeableConcept.coding[0].code') AS value,
       r ->> '$.valueQuantity.unit' AS value_unit, times[1] AS effective_date, file_path AS file_source, code
FROM entries WHERE resource_type = 'Observation'
