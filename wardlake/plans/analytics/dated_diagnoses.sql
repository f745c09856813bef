-- Shared table: conditions dated by the earliest start of their encounter.
diagnoses AS (
    SELECT patient_id, event_time, code
    FROM conditions
    JOIN (SELECT encounter_id, min(period_start) AS event_time FROM encounters GROUP BY ALL) USING (encounter_id)
)
