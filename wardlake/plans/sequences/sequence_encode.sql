WITH {{ plans/sequences/coded_events }}
SELECT patient_id, count(*)::INT AS length, count(next_code) = 512 AS truncated,
       list_resize(list(token_id ORDER BY position), 512, 0) AS input_ids,
       list_resize(list(position::INT ORDER BY position), 512, 0) AS position_ids
FROM trajectory JOIN tokens USING (code) GROUP BY patient_id
