SELECT image_id, diagnosis_code, patient_id, minio_path,
       (SELECT min(period_start) FROM encounters WHERE patient_id = i.patient_id AND encounter_id = i.encounter_id)
           AS visit_start,
       EXISTS (
           FROM conditions WHERE patient_id = i.patient_id AND encounter_id = i.encounter_id AND code = diagnosis_code
       ) AS diagnosed,
       coalesce((
           SELECT list_sort(list(DISTINCT code)) FROM observations
           WHERE patient_id = i.patient_id AND encounter_id = i.encounter_id AND code IS NOT NULL
       ), []) AS findings
FROM (SELECT DISTINCT * FROM retinal_images WHERE diagnosis_code IS NOT NULL) i
