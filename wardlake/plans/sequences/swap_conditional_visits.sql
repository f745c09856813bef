WITH {{ plans/sequences/coded_events }}, visit_codes AS (
    SELECT DISTINCT patient_id, visit::INT AS visit, code FROM trajectory
), best AS (
    SELECT a.patient_id, a.visit AS visit_a, b.visit AS visit_b, coalesce(sum(n), 0)::BIGINT AS score
    FROM visit_codes a JOIN visit_codes b ON a.patient_id = b.patient_id AND a.visit < b.visit
    LEFT JOIN successions ON from_code = a.code AND to_code = b.code
    GROUP BY a.patient_id, a.visit, b.visit
    QUALIFY row_number() OVER (PARTITION BY a.patient_id ORDER BY score DESC, visit_a, visit_b) = 1
), moved AS (
    SELECT *, 512 * CASE visit WHEN visit_a THEN visit_b WHEN visit_b THEN visit_a ELSE visit END + position
                  AS new_position
    FROM trajectory JOIN best USING (patient_id)
), {{ plans/sequences/rule_flags }}
SELECT * FROM best JOIN flags USING (patient_id)
