-- Shared tables: the states, codes, branches and transitions of all readable modules.
documents AS (
    SELECT *, CASE WHEN json_valid(module_json) THEN module_json END::JSON AS document FROM module_files
), modules AS (
    SELECT *, json_extract(document, '$.states') AS body FROM documents WHERE json_type(document, '$.states') = 'OBJECT'
), states AS (
    SELECT *, if(json_type(state, '$.type') = 'VARCHAR', state ->> '$.type', NULL) AS state_type
    FROM (
        SELECT file_id, unnest(json_keys(body)) AS state_name, unnest(json_extract(body, '$.*')) AS state FROM modules
    )
), codes AS (
    SELECT file_id, state_name,
           if(json_type(entry, '$.system') = 'VARCHAR', entry ->> '$.system', NULL) AS code_system,
           if(json_type(entry, '$.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), entry ->> '$.code', NULL) AS code
    FROM (SELECT *, unnest(json_extract(state, '$.codes[*]')) AS entry FROM states)
), lists AS (
    SELECT file_id, state_name, 0 AS list_number, json_extract(state, '$.distributed_transition[*]') AS items
    FROM states
    UNION ALL
    SELECT file_id, state_name, generate_subscripts(cases, 1)::INT, json_extract(unnest(cases), '$.distributions[*]')
    FROM (SELECT *, json_extract(state, '$.complex_transition[*]') AS cases FROM states)
), branches AS (
    SELECT file_id, state_name, list_number,
           if(json_type(branch, '$.transition') = 'VARCHAR', branch ->> '$.transition', NULL) AS target,
           if(json_type(branch, '$.distribution') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), branch ->> '$.distribution', NULL)
               ::DOUBLE AS chance
    FROM (SELECT *, unnest(items) AS branch FROM lists)
), transitions AS (
    SELECT file_id, state_name, if(list_number = 0, 'distributed', 'complex') AS kind, target
    FROM branches WHERE target IS NOT NULL
    UNION
    SELECT file_id, state_name, 'direct', state ->> '$.direct_transition'
    FROM states WHERE json_type(state, '$.direct_transition') = 'VARCHAR'
), unknown_types AS (
    SELECT * FROM states WHERE coalesce(state_type, '') NOT IN (
        'Initial', 'Terminal', 'ConditionOnset', 'MedicationOrder', 'Observation', 'Procedure', 'Encounter',
        'Delay', 'Death', 'SetAttribute', 'CarePlanStart', 'CarePlanEnd')
), unknown_systems AS (
    SELECT * FROM codes WHERE coalesce(code_system, '') NOT IN ('ICD-10-CM', 'SNOMED-CT', 'LOINC', 'RxNorm')
), dangling AS (
    SELECT * FROM transitions t ANTI JOIN states s ON s.file_id = t.file_id AND s.state_name = t.target
)
