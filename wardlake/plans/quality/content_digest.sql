WITH hashed AS (
    SELECT sha256(array_to_string(list_transform(
        [condition_id, patient_id, encounter_id, clinical_status, condition_text, file_source, code],
        lambda v: coalesce(strlen(v) || ':' || v, '-')), '')) AS hash
    FROM conditions
), prefixes AS (
    SELECT hash[:3] AS prefix, count(*) AS row_count, sha256(string_agg(hash, '' ORDER BY hash)) AS digest
    FROM hashed GROUP BY ALL
)
SELECT * FROM prefixes
UNION ALL
SELECT 'all', coalesce(sum(row_count), 0)::BIGINT, sha256(coalesce(string_agg(digest, '' ORDER BY prefix), ''))
FROM prefixes
