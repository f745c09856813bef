WITH {{ plans/analytics/demographics }}, embedded AS (
    SELECT e.age_group, gender, count(*) AS n, avg(readmitted) AS rate
    FROM patient_embeddings e JOIN people USING (patient_id) GROUP BY ALL
), studied AS (SELECT age_group, gender, count(*) AS n, avg(readmitted) AS rate FROM study_records GROUP BY ALL)
SELECT coalesce(e.age_group, s.age_group) AS age_group, coalesce(e.gender, s.gender) AS gender,
       coalesce(e.n, 0) AS embeddings, coalesce(s.n, 0) AS study_rows, e.rate AS embedding_rate, s.rate AS study_rate
FROM embedded e FULL JOIN studied s
  ON e.age_group IS NOT DISTINCT FROM s.age_group AND e.gender IS NOT DISTINCT FROM s.gender
