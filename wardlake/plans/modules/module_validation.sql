WITH {{ plans/modules/module_states }}, reach AS ({{ plans/modules/module_reachability }}), findings AS (
    SELECT file_id,
           (SELECT count(*) FROM unknown_types WHERE file_id = m.file_id)::INT AS bad_types,
           (SELECT count(DISTINCT target) FROM dangling WHERE file_id = m.file_id)::INT AS missing_targets,
           (SELECT count(*) FROM reach WHERE file_id = m.file_id AND steps_from_initial IS NULL)::INT AS orphan_states,
           EXISTS (FROM reach WHERE file_id = m.file_id AND state_type = 'Terminal' AND steps_from_initial IS NOT NULL)
               AS terminal_reachable,
           (SELECT count(*) FROM unknown_systems WHERE file_id = m.file_id)::INT AS bad_systems,
           (SELECT count(*) FROM branches WHERE file_id = m.file_id AND chance NOT BETWEEN 0 AND 1)::INT
               AS bad_probabilities
    FROM modules m
)
SELECT file_id, bad_types IS NOT NULL AS readable, findings.* EXCLUDE (file_id),
       CASE WHEN terminal_reachable
                 AND bad_types + missing_targets + orphan_states + bad_systems + bad_probabilities = 0 THEN 'valid'
            WHEN attempt >= 5 THEN 'abort' ELSE 'refine' END AS decision
FROM module_files LEFT JOIN findings USING (file_id)
