SELECT patient_id,
       max(latest_value) FILTER (code = 'LB-SBP') AS systolic_bp,
       max(latest_value) FILTER (code = 'LB-DBP') AS diastolic_bp,
       max(latest_value) FILTER (code = 'LB-HR') AS pulse,
       max(latest_value) FILTER (code = 'LB-WBC') AS white_cells,
       max(latest_value) FILTER (code = 'LB-PLT') AS platelets,
       max(latest_value) FILTER (code = 'LB-COG') AS cognitive_score,
       max(effective_date) AS latest_at
FROM ({{ plans/streams/stream_latest_labs }})
WHERE code IN ('LB-SBP', 'LB-DBP', 'LB-HR', 'LB-WBC', 'LB-PLT', 'LB-COG') GROUP BY patient_id
