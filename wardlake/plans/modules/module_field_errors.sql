WITH {{ plans/modules/module_states }}, expected (in_state, field, kind, required) AS (
    VALUES (false, 'name', 'VARCHAR', true), (false, 'states', 'OBJECT', true), (true, 'type', 'VARCHAR', true),
           (true, 'codes', 'ARRAY', false), (true, 'direct_transition', 'VARCHAR', false),
           (true, 'distributed_transition', 'ARRAY', false), (true, 'complex_transition', 'ARRAY', false),
           (true, 'chronic', 'BOOLEAN', false), (true, 'assign_to_attribute', 'VARCHAR', false),
           (true, 'target_encounter', 'VARCHAR', false)
), objects AS (
    SELECT file_id, NULL AS state_name, false AS in_state, document AS body
    FROM documents WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT file_id, state_name, true, state FROM states WHERE json_type(state) = 'OBJECT'
), listed AS (
    SELECT *, coalesce(json_type(body, '$.' || field), 'NULL') AS found FROM objects JOIN expected USING (in_state)
)
SELECT file_id, state_name, field, if(found = 'NULL', 'missing', 'wrong_type') AS problem
FROM listed WHERE if(found = 'NULL', required, found <> kind)
UNION ALL
SELECT file_id, state_name, field, 'extra'
FROM (SELECT *, unnest(json_keys(body)) AS field FROM objects) ANTI JOIN expected USING (in_state, field)
UNION ALL
SELECT file_id, NULL, NULL, 'invalid_json' FROM documents WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
