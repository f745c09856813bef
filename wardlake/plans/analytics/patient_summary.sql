WITH {{ plans/analytics/demographics }}
SELECT p.*,
       (SELECT count(DISTINCT encounter_id) FROM encounters WHERE patient_id = p.patient_id) AS encounter_count,
       (SELECT count(DISTINCT condition_id) FROM conditions WHERE patient_id = p.patient_id) AS condition_count,
       (SELECT count(DISTINCT observation_id) FROM observations WHERE patient_id = p.patient_id) AS observation_count,
       (SELECT count(DISTINCT procedure_id) FROM clinical_procedures WHERE patient_id = p.patient_id)
           AS procedure_count,
       (SELECT min(period_start) FROM encounters WHERE patient_id = p.patient_id) AS first_visit,
       (SELECT max(period_start) FROM encounters WHERE patient_id = p.patient_id) AS last_visit
FROM people p
