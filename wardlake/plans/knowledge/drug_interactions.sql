WITH exposures AS (
    SELECT patient_id, code, started_at, coalesce(max(ended_at), TIMESTAMP '2026-01-01') AS ended_at
    FROM medications WHERE started_at IS NOT NULL GROUP BY ALL
), links AS (
    SELECT least(source_code, target_code) AS code_a, greatest(source_code, target_code) AS code_b,
           max(weight) AS severity
    FROM knowledge_edges WHERE relation = 'interacts_with' AND source_code <> target_code GROUP BY ALL
), shared AS (
    SELECT patient_id, links.*, greatest(a.started_at, b.started_at) AS since, least(a.ended_at, b.ended_at) AS until
    FROM exposures a JOIN exposures b USING (patient_id) JOIN links ON a.code = code_a AND b.code = code_b
)
SELECT patient_id, code_a, code_b, count(*) AS overlap_count, min(since) AS first_overlap,
       max(epoch_us(until) - epoch_us(since)) / 3.6e9 AS longest_hours, severity
FROM shared WHERE since < until GROUP BY ALL
