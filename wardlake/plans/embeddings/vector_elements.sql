-- Shared table: one row per element of each embedding that has exactly 32 finite numbers.
elements AS (
    SELECT embedding_id, age_group, diagnosis_category, medication_class,
           (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS x
    FROM patient_embeddings
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
)
