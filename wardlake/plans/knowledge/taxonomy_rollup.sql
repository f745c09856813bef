WITH coded AS (
    SELECT * FROM (
        SELECT patient_id, code FROM conditions
        UNION SELECT patient_id, code FROM clinical_procedures
        UNION SELECT patient_id, code FROM medications
    ) WHERE patient_id IS NOT NULL AND code IS NOT NULL
), under AS (
    SELECT patient_id, code, code AS concept FROM coded
    UNION ALL
    SELECT patient_id, code, ancestor FROM coded JOIN ({{ plans/knowledge/taxonomy_closure }}) USING (code)
)
SELECT concept, count(DISTINCT patient_id) AS patients, count(DISTINCT code) AS codes,
       count(*) FILTER (code = concept) AS direct_patients
FROM under GROUP BY concept
