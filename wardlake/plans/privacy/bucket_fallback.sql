WITH judged AS (
    SELECT record_id, bucket_id AS first_bucket,
           CASE WHEN diverse THEN 'kept'
                WHEN count(DISTINCT primary_diagnosis_code) OVER (PARTITION BY diverse) >= 5 THEN 'merged'
                ELSE 'suppressed' END AS outcome
    FROM study_records JOIN ({{ plans/privacy/l_diversity_check }}) ON bucket_id = concat_ws('_', age_group, gender)
)
SELECT record_id, first_bucket,
       CASE outcome WHEN 'kept' THEN first_bucket WHEN 'merged' THEN 'generic_fallback_bucket' END AS bucket_id, outcome
FROM judged
