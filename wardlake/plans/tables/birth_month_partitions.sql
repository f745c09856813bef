SELECT date_trunc('month', birth_date)::DATE AS birth_month, count(*) AS row_count,
       count(DISTINCT patient_id) AS patients, min(birth_date) AS first_birth, max(birth_date) AS last_birth
FROM patients GROUP BY ALL
