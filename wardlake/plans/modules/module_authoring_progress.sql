WITH verdicts AS ({{ plans/modules/module_verdicts }})
SELECT disease_name, count(*) AS drafts, count(*) FILTER (decision = 'valid') AS valid_drafts,
       min(attempt) FILTER (decision = 'valid') AS first_valid_attempt,
       last(file_id ORDER BY submitted_at, file_id) FILTER (decision = 'valid') AS accepted_file_id,
       last(decision ORDER BY submitted_at, file_id) AS latest_decision
FROM verdicts GROUP BY disease_name
