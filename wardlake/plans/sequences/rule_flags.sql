-- Shared tables: for each patient in "moved", the codes by new_position and whether more are now unjustified.
needs AS (
    SELECT m.patient_id, m.position, NOT coalesce(bool_or(d.position < m.position), false) AS was_unjustified,
           NOT coalesce(bool_or(d.new_position < m.new_position), false) AS is_unjustified
    FROM moved m JOIN knowledge_edges ON relation = 'requires' AND source_code = m.code
    LEFT JOIN moved d ON d.patient_id = m.patient_id AND d.code = target_code
    GROUP BY ALL
), flags AS (
    SELECT patient_id, list(code ORDER BY new_position) AS swapped_codes,
           count(*) FILTER (is_unjustified) > count(*) FILTER (was_unjustified) AS flagged
    FROM moved LEFT JOIN needs USING (patient_id, position) GROUP BY patient_id
)
