WITH targets (cohort, target_records) AS (
    VALUES ('leukemia_chemotherapy', 2500000::BIGINT), ('diabetic_retinopathy', 3000000), ('heart_and_brain', 4500000)
), members AS (
    SELECT DISTINCT target_code AS cohort, patient_id
    FROM conditions JOIN knowledge_edges ON code = source_code WHERE relation = 'in_cohort'
), owned (patient_id, record) AS (
    SELECT patient_id, 'e' || encounter_id FROM encounters
    UNION ALL SELECT patient_id, 'c' || condition_id FROM conditions
    UNION ALL SELECT patient_id, 'o' || observation_id FROM observations
    UNION ALL SELECT patient_id, 'p' || procedure_id FROM clinical_procedures
    UNION ALL SELECT patient_id, 'm' || medication_id FROM medications
)
SELECT cohort, count(DISTINCT patient_id) AS patients, count(DISTINCT record) AS records, target_records,
       records / target_records AS share_of_target
FROM targets LEFT JOIN members USING (cohort) LEFT JOIN owned USING (patient_id) GROUP BY cohort, target_records
