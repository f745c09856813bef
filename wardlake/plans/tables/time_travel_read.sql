WITH dated AS (SELECT *, split_part(file_source, '/', 2)::DATE AS load_date FROM conditions)
SELECT as_of_date, clinical_status, count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM (SELECT DISTINCT load_date AS as_of_date FROM dated) JOIN dated ON load_date <= as_of_date
GROUP BY ALL
