SELECT split_part(file_source, '/', 2)::DATE AS load_date, count(*) AS row_count,
       count(*) - count(observation_id) AS null_ids, count(*) - count(patient_id) AS null_patients,
       count(*) - count(observation_text) AS null_texts,
       count(*) - count(observation_id || patient_id || observation_text) AS failing_rows,
       if(failing_rows = 0, 'PASSED', 'FAILED') AS status
FROM observations GROUP BY 1
