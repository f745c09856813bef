WITH loads AS (
    SELECT split_part(file_source, '/', 2)::DATE AS load_date, count(*) AS added_rows FROM encounters GROUP BY ALL
), commits AS (
    SELECT (row_number() OVER (ORDER BY load_date))::INT AS n, count(*) OVER () AS total, * FROM loads
)
SELECT n AS commit_number, load_date, added_rows, if(n = 6, 2, nullif(n - 1, 0)) AS parent_number,
       if(total >= 5 AND n IN (3, 4, 5), 0, added_rows) AS visible_rows, n = if(total = 5, 2, total) AS is_current
FROM commits
