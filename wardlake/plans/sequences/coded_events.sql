-- Shared tables: every patient's distinct events in order, and the first 512 of them with their visits.
{{ plans/analytics/dated_diagnoses }}, events AS (
    SELECT *, row_number() OVER history - 1 AS position, lead(code) OVER history AS next_code,
           dense_rank() OVER (PARTITION BY patient_id ORDER BY event_time::DATE) - 1 AS visit
    FROM (
        SELECT * FROM diagnoses
        UNION SELECT patient_id, effective_date, code FROM observations
        UNION SELECT patient_id, procedure_date, code FROM clinical_procedures
        UNION SELECT patient_id, started_at, code FROM medications
    )
    WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND code IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY event_time, code)
), trajectory AS (
    SELECT * FROM events WHERE position < 512
), successions AS (
    SELECT code AS from_code, next_code AS to_code, count(*) AS n, n / sum(n) OVER (PARTITION BY code) AS p
    FROM trajectory WHERE position < 511 AND next_code IS NOT NULL GROUP BY code, next_code
), tokens AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, code))::INT AS token_id, code, count(*) AS events,
           count(DISTINCT patient_id) AS patients
    FROM events GROUP BY code
)
