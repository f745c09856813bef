WITH {{ plans/analytics/demographics }}, {{ plans/analytics/dated_diagnoses }}, firsts AS (
    SELECT * FROM (
        SELECT 'diagnosis' AS kind, * FROM diagnoses
        UNION ALL SELECT 'medication', patient_id, started_at, code FROM medications
        UNION ALL SELECT 'procedure', patient_id, procedure_date, code FROM clinical_procedures
    )
    WHERE event_time IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, patient_id ORDER BY event_time, code) = 1
)
SELECT patient_id, age_group, gender, systolic_bp,
       max(code) FILTER (kind = 'diagnosis') AS primary_diagnosis_code,
       max(code) FILTER (kind = 'medication') AS medication_code,
       max(code) FILTER (kind = 'procedure') AS procedure_code
FROM people LEFT JOIN ({{ plans/analytics/lab_panel }}) USING (patient_id) LEFT JOIN firsts USING (patient_id)
GROUP BY ALL
