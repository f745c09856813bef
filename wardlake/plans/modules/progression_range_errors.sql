WITH stages AS (
    SELECT file_id, generate_subscripts(items, 1)::INT AS stage_number, unnest(items) AS stage
    FROM (
        SELECT file_id, json_extract(if(json_valid(progression_json), progression_json, NULL), '$.stages[*]') AS items
        FROM module_files
    )
), members AS (
    SELECT file_id, stage_number, 0 AS transition_number, unnest(['min_age', 'max_age', 'duration_mean']) AS field,
           unnest([120, 120, 'inf'::DOUBLE]) AS highest, stage AS owner
    FROM stages
    UNION ALL
    SELECT file_id, stage_number, generate_subscripts(items, 1)::INT, 'probability', 1, unnest(items)
    FROM (SELECT *, json_extract(stage, '$.transitions[*]') AS items FROM stages)
)
SELECT file_id, stage_number, transition_number, field, try_cast(owner ->> ('$.' || field) AS DOUBLE) AS bad_number
FROM members WHERE json_type(owner, '$.' || field) <> 'VARCHAR' AND bad_number NOT BETWEEN 0 AND highest
UNION ALL
SELECT file_id, stage_number, 0, 'duration_unit', NULL
FROM stages WHERE (stage ->> '$.duration_unit') NOT IN ('days', 'weeks', 'months', 'years')
UNION ALL
SELECT file_id, 0, 0, 'json', NULL FROM module_files WHERE NOT json_valid(progression_json)
