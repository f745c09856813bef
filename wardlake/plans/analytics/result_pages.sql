SELECT page_number, lag(max(observation_id)) OVER (ORDER BY page_number) AS after_cursor,
       min(observation_id) AS first_id, max(observation_id) AS last_id, count(*) AS row_count
FROM (
    SELECT observation_id, (dense_rank() OVER (ORDER BY observation_id) - 1) // 500 + 1 AS page_number
    FROM observations WHERE observation_id IS NOT NULL
)
GROUP BY page_number
