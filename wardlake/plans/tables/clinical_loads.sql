-- Shared table: the rows that each load date added to each clinical table.
loads AS (
    SELECT table_name, split_part(file_source, '/', 2)::DATE AS load_date, count(*) AS added_rows
    FROM (
        SELECT 'patients' AS table_name, file_source FROM patients
        UNION ALL SELECT 'encounters', file_source FROM encounters
        UNION ALL SELECT 'conditions', file_source FROM conditions
        UNION ALL SELECT 'observations', file_source FROM observations
        UNION ALL SELECT 'clinical_procedures', file_source FROM clinical_procedures
    )
    GROUP BY ALL
)
