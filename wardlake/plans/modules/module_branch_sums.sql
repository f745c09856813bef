WITH {{ plans/modules/module_states }}
SELECT file_id, state_name, list_number, count(*)::INT AS branches, coalesce(sum(chance), 0) AS total,
       (count(*) FILTER (chance NOT BETWEEN 0 AND 1))::INT AS out_of_range,
       out_of_range = 0 AND abs(total - 1) <= 1e-6 AS sound
FROM branches GROUP BY file_id, state_name, list_number
