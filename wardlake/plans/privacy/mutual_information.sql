WITH cells AS (
    SELECT record_id,
           unnest(['age_group', 'gender', 'marital_status', 'medication_code', 'primary_diagnosis_code',
                   'procedure_code']) AS name,
           unnest([age_group, gender, marital_status, medication_code, primary_diagnosis_code, procedure_code]) AS value
    FROM study_records
), joint AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) / (SELECT count(*) FROM study_records) AS p,
           sum(count(*)) OVER (PARTITION BY a.name, b.name, a.value) / (SELECT count(*) FROM study_records) AS p_a,
           sum(count(*)) OVER (PARTITION BY a.name, b.name, b.value) / (SELECT count(*) FROM study_records) AS p_b
    FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.name < b.name
    GROUP BY a.name, b.name, a.value, b.value
)
SELECT column_a, column_b, count(*) AS value_pairs, sum(p * ln(p / (p_a * p_b))) AS mutual_information
FROM joint GROUP BY ALL
