WITH {{ plans/sequences/coded_events }}
SELECT code AS from_code, next_code AS to_code, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY code) AS probability
FROM events WHERE next_code IS NOT NULL GROUP BY code, next_code
