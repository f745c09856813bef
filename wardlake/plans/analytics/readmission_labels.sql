WITH stays AS ({{ plans/analytics/prolonged_stay_labels }})
SELECT s.patient_id, s.encounter_id, s.stay_end, min(later.stay_start) AS next_start,
       coalesce(next_start <= s.stay_end + INTERVAL 720 HOUR, false) AS readmitted
FROM stays s LEFT JOIN stays later
  ON later.patient_id = s.patient_id AND later.encounter_id <> s.encounter_id AND later.stay_start >= s.stay_end
WHERE s.stay_hours IS NOT NULL GROUP BY s.patient_id, s.encounter_id, s.stay_end
