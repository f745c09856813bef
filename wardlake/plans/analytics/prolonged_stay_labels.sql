SELECT patient_id, encounter_id, min(period_start) AS stay_start, max(period_end) AS stay_end,
       if(stay_start <= stay_end, (epoch_us(stay_end) - epoch_us(stay_start)) / 3.6e9, NULL) AS stay_hours,
       stay_hours > 168 AS prolonged
FROM encounters WHERE class_code = 'IMP' AND patient_id IS NOT NULL AND encounter_id IS NOT NULL
GROUP BY patient_id, encounter_id
