WITH {{ plans/ingestion/bundle_entries }}
SELECT id AS patient_id, dates[1] AS birth_date, dates[2] AS death_date,
       r ->> '$.name[0].given[0]' AS first_name, r ->> '$.name[0].family' AS last_name, gender,
       r ->> '$.address[0].city' AS address_city, r ->> '$.address[0].state' AS address_state,
       r ->> '$.address[0].postalCode' AS address_zip, r ->> '$.maritalStatus.text' AS marital_status,
       r ->> '$.identifier[0].value' AS mrn, file_path AS file_source
FROM entries WHERE resource_type = 'Patient'
