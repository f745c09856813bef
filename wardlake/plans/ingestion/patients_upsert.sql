WITH {{ plans/ingestion/bundle_entries }}, candidates AS (
    SELECT patient_id, last_name, gender, address_city, address_zip, marital_status, file_source, -1 AS entry_index
    FROM patients
    UNION ALL
    SELECT id, r ->> '$.name[0].family', gender, r ->> '$.address[0].city', r ->> '$.address[0].postalCode',
           r ->> '$.maritalStatus.text', file_path, entry_index
    FROM entries WHERE resource_type = 'Patient'
)
SELECT * EXCLUDE (entry_index),
       CASE WHEN min(entry_index) OVER (PARTITION BY patient_id) >= 0 THEN 'inserted'
            WHEN entry_index >= 0 THEN 'updated' ELSE 'kept' END AS action
FROM candidates WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_source DESC, entry_index DESC) = 1
