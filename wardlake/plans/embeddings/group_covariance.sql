WITH {{ plans/embeddings/vector_elements }}
SELECT a.diagnosis_category, a.dim AS dim_a, b.dim AS dim_b, count(*) AS embeddings, covar_samp(a.x, b.x) AS covariance
FROM elements a JOIN elements b ON a.embedding_id = b.embedding_id AND a.dim <= b.dim GROUP BY ALL
