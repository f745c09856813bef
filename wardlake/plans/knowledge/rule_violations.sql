WITH {{ plans/analytics/dated_diagnoses }}, checked AS (
    SELECT p.patient_id, p.code, procedure_date, max(coalesce(weight, 1)) AS cost, count(d.code) = 0 AS violated
    FROM clinical_procedures p
    JOIN knowledge_edges ON relation = 'requires' AND source_code = p.code
    LEFT JOIN diagnoses d ON d.patient_id = p.patient_id AND d.code = target_code AND event_time <= procedure_date
    WHERE p.patient_id IS NOT NULL AND procedure_date IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, count(*) AS checked, count(*) FILTER (violated) AS violations,
       sum(if(violated, cost, 0)) AS penalty, min(procedure_date) FILTER (violated) AS first_violation
FROM checked GROUP BY patient_id
