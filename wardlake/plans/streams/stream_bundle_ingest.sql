WITH {{ plans/ingestion/checked_entries }}, verdicts AS (
    SELECT file_path, landing_date,
           readable AND file_path NOT IN (SELECT file_path FROM checked WHERE len(reasons) > 0) AS accepted
    FROM documents
)
SELECT landing_date, count(DISTINCT file_path) FILTER (accepted) AS accepted_files,
       count(DISTINCT file_path) FILTER (NOT accepted) AS quarantined_files,
       count(*) FILTER (accepted AND turn = 1) AS patient_rows,
       count(*) FILTER (accepted AND turn = 2) AS encounter_rows,
       count(*) FILTER (accepted AND turn = 3) AS condition_rows,
       count(*) FILTER (accepted AND turn = 4) AS observation_rows,
       count(*) FILTER (accepted AND turn = 5) AS procedure_rows
FROM verdicts LEFT JOIN checked USING (file_path, landing_date) GROUP BY landing_date
