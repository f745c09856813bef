SELECT grouping(age_group, diagnosis_category, medication_class)::INT AS rolled_up,
       age_group, diagnosis_category, medication_class, count(*) AS embeddings,
       count(DISTINCT patient_id) AS patients, avg(readmitted) AS readmitted_rate,
       avg(progressed) AS progressed_rate, avg(long_stay) AS long_stay_rate
FROM patient_embeddings GROUP BY CUBE (age_group, diagnosis_category, medication_class) HAVING count(*) > 0
