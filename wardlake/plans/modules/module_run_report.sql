WITH {{ plans/modules/module_states }}, runs AS (
    SELECT f.*, string_split(f.run_stdout, chr(10)) AS lines, json_keys(body) AS names
    FROM module_files f LEFT JOIN modules USING (file_id) WHERE f.run_stdout IS NOT NULL
)
SELECT file_id,
       list_filter(string_split(coalesce(run_stderr, ''), chr(10)), lambda line: contains(line, 'ERROR'))
           AS error_lines,
       len(list_filter(lines, lambda line: starts_with(line, 'PATIENT ')))::INT AS patients_generated,
       patients_generated / 50 AS success_rate, contains(run_stdout, 'Terminal') AS terminal_seen,
       list_sort(list_filter(names, lambda name: NOT list_contains(lines, 'STATE ' || name))) AS dead_states
FROM runs
