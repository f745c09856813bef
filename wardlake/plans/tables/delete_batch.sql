SELECT split_part(file_source, '/', 2)::DATE AS load_date, count(*) AS rows_before,
       count(*) FILTER (file_source NOT LIKE '%2026-01-03%') AS rows_after
FROM observations GROUP BY ALL
