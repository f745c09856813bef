WITH {{ plans/analytics/demographics }}, categories AS (
    SELECT kind, patient_id, code[:4] AS category
    FROM (
        SELECT 'diagnosis' AS kind, patient_id, condition_id AS id, code FROM conditions
        UNION ALL SELECT 'medication', patient_id, medication_id, code FROM medications
    )
    WHERE id IS NOT NULL AND code IS NOT NULL GROUP BY kind, patient_id, category
    QUALIFY row_number() OVER (PARTITION BY kind, patient_id ORDER BY count(DISTINCT id) DESC, category) = 1
)
SELECT embedding_id, e.patient_id, p.age_group, d.category AS diagnosis_category, m.category AS medication_class,
       e.age_group IS DISTINCT FROM p.age_group OR e.diagnosis_category IS DISTINCT FROM d.category
           OR e.medication_class IS DISTINCT FROM m.category AS moved
FROM patient_embeddings e
LEFT JOIN people p ON p.patient_id = e.patient_id
LEFT JOIN categories d ON d.patient_id = e.patient_id AND d.kind = 'diagnosis'
LEFT JOIN categories m ON m.patient_id = e.patient_id AND m.kind = 'medication'
