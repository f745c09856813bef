WITH counted AS (SELECT file_id, count(*) AS found FROM ({{ plans/modules/module_feedback }}) GROUP BY file_id)
SELECT file_id, disease_name, attempt, submitted_at, coalesce(found, 0)::INT AS issues,
       CASE WHEN found > 0 AND attempt >= 5 THEN 'abort' WHEN found > 0 THEN 'refine'
            WHEN run_stdout IS NULL THEN 'untried' ELSE 'valid' END AS decision
FROM module_files LEFT JOIN counted USING (file_id)
