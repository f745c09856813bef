WITH {{ plans/ingestion/checked_entries }}, judged AS (
    SELECT *, sum(failing_rows) OVER (PARTITION BY landing_date) = 0 AS published FROM batches
)
SELECT landing_date, table_name, batch_rows, failing_rows, published,
       (sum(if(published, batch_rows, 0)) OVER (PARTITION BY turn ORDER BY landing_date))::BIGINT AS table_rows
FROM judged
