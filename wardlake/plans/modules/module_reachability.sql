WITH RECURSIVE {{ plans/modules/module_states }}, edges AS (
    SELECT file_id, unnest(['Initial', 'Terminal']) AS origin, unnest([state_name, target]) AS state_name,
           unnest([target, state_name]) AS neighbour
    FROM transitions
), walks AS (
    SELECT file_id, state_type AS origin, state_name, 0 AS steps, count(*) OVER (PARTITION BY file_id) AS size
    FROM states QUALIFY state_type IN ('Initial', 'Terminal')
    UNION
    SELECT file_id, origin, neighbour, steps + 1, size
    FROM walks JOIN edges USING (file_id, origin, state_name) WHERE steps < size
)
SELECT file_id, state_name, state_type, min(steps) FILTER (origin = 'Initial') AS steps_from_initial,
       min(steps) FILTER (origin = 'Terminal') AS steps_to_terminal
FROM states LEFT JOIN walks USING (file_id, state_name) GROUP BY ALL
