WITH {{ plans/embeddings/vector_elements }}, means AS (
    SELECT (3 - bit_count(grouping(age_group, diagnosis_category, medication_class)))::INT AS level,
           age_group, diagnosis_category, medication_class, dim, count(*) AS embeddings, avg(x) AS mean
    FROM elements GROUP BY dim, ROLLUP (age_group, diagnosis_category, medication_class)
)
SELECT * EXCLUDE (dim, mean), list(mean ORDER BY dim) AS centroid FROM means GROUP BY ALL
