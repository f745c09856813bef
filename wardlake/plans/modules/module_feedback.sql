WITH {{ plans/modules/module_states }},
reach AS ({{ plans/modules/module_reachability }}),
verdicts AS ({{ plans/modules/module_validation }}),
runs AS ({{ plans/modules/module_run_report }}),
coverage AS ({{ plans/modules/module_code_coverage }}),
issues (file_id, place, problem, subject) AS (
    SELECT file_id, 1, 'unreadable', NULL FROM verdicts WHERE NOT readable
    UNION SELECT file_id, 2, 'unknown_type', state_name FROM unknown_types
    UNION SELECT file_id, 3, 'missing_target', target FROM dangling
    UNION SELECT file_id, 4, 'orphan_state', state_name FROM reach WHERE steps_from_initial IS NULL
    UNION SELECT file_id, 5, 'no_terminal', NULL FROM verdicts WHERE NOT terminal_reachable
    UNION SELECT file_id, 6, 'unknown_code_system', state_name FROM unknown_systems
    UNION SELECT file_id, 7, 'impossible_probability', state_name FROM branches WHERE chance NOT BETWEEN 0 AND 1
    UNION SELECT file_id, 8, 'run_error', unnest(list_filter(
        string_split(run_stderr, chr(10)), lambda line: contains(line, 'ERROR'))) FROM module_files
    UNION SELECT file_id, 9, 'dead_state', unnest(dead_states) FROM runs
    UNION SELECT file_id, 10, 'missing_code', code_system || ' ' || code FROM coverage WHERE times_seen = 0
    UNION SELECT file_id, 11, 'run_never_ended', NULL FROM runs WHERE NOT terminal_seen
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY place, subject))::INT AS issue_number,
       problem, subject
FROM issues
