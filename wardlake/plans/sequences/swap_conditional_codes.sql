WITH {{ plans/sequences/coded_events }}, best AS (
    SELECT a.patient_id, a.position::INT AS position_a, b.position::INT AS position_b, coalesce(p, 0) AS probability
    FROM trajectory a JOIN trajectory b ON a.patient_id = b.patient_id AND a.visit < b.visit AND a.code <> b.code
    LEFT JOIN successions ON from_code = a.code AND to_code = b.code
    QUALIFY row_number() OVER (PARTITION BY a.patient_id ORDER BY probability DESC, position_a, position_b) = 1
), moved AS (
    SELECT *, CASE position WHEN position_a THEN position_b WHEN position_b THEN position_a ELSE position END
                  AS new_position
    FROM trajectory JOIN best USING (patient_id)
), {{ plans/sequences/rule_flags }}
SELECT * FROM best JOIN flags USING (patient_id)
