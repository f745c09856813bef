WITH {{ plans/sequences/coded_events }}
SELECT patient_id, (visit + 1)::INT AS visit_number, event_time::DATE AS visit_date, min(position) AS first_position,
       list(code ORDER BY position) AS codes
FROM events GROUP BY ALL
