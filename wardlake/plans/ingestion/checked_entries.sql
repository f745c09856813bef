-- Shared tables: the five loaded resource types, the rules each entry breaks, and the batches per date.
{{ plans/ingestion/bundle_entries }}, kinds (turn, resource_type, table_name) AS (
    VALUES (1, 'Patient', 'patients'), (2, 'Encounter', 'encounters'), (3, 'Condition', 'conditions'),
           (4, 'Observation', 'observations'), (5, 'Procedure', 'clinical_procedures')
), checked AS (
    SELECT *, list_sort(list_filter([
               CASE WHEN id IS NULL THEN 'id' END,
               CASE WHEN turn = 1 AND length(id) <> 36 THEN 'id_length' END,
               CASE WHEN turn = 1 AND dates[1] IS NULL THEN 'birth_date' END,
               CASE WHEN turn = 1 AND gender NOT IN ('male', 'female', 'other', 'unknown') THEN 'gender' END,
               CASE WHEN turn > 1 AND subject IS NULL THEN 'subject' END,
               CASE WHEN turn = 2 AND times[1] IS NULL THEN 'period_start' END,
               CASE WHEN turn > 2 AND code_text IS NULL THEN 'text' END
           ], lambda reason: reason IS NOT NULL)) AS reasons
    FROM entries JOIN kinds USING (resource_type)
), slots AS (
    SELECT landing_date, unnest([1, 2, 3, 4, 5]) AS turn FROM (SELECT DISTINCT landing_date FROM landing_bundles)
), batches AS (
    SELECT landing_date, turn, kinds.table_name, count(reasons) AS batch_rows,
           count(*) FILTER (len(reasons) > 0) AS failing_rows
    FROM slots JOIN kinds USING (turn) LEFT JOIN checked USING (landing_date, turn)
    GROUP BY ALL
)
