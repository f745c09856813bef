WITH coded AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS patients, count(DISTINCT patient_id) OVER () AS total
    FROM (SELECT DISTINCT patient_id, code FROM conditions WHERE patient_id IS NOT NULL AND code IS NOT NULL)
)
SELECT a.code AS code_a, b.code AS code_b, a.patients AS patients_a, b.patients AS patients_b,
       count(*) AS patients_both, count(*) / a.total AS support, count(*) * a.total / (a.patients * b.patients) AS lift
FROM coded a JOIN coded b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients, a.total
