SELECT concat_ws('_', age_group, gender) AS bucket_id, count(*) AS records,
       count(DISTINCT primary_diagnosis_code) AS distinct_diagnoses, distinct_diagnoses >= 5 AS diverse
FROM study_records GROUP BY 1
