WITH measured (table_name, column_name, rule, checked_rows, passing_rows) AS (
    SELECT 'patients', unnest(['patient_id', 'birth_date']), 'not_null', count(*),
           unnest([count(patient_id), count(birth_date)]) FROM patients
    UNION ALL
    SELECT 'patients', 'gender', 'in_set', count(gender),
           count(*) FILTER (gender IN ('male', 'female', 'other', 'unknown')) FROM patients
    UNION ALL
    SELECT 'patients', 'patient_id', 'length', count(patient_id), count(*) FILTER (length(patient_id) = 36)
    FROM patients
    UNION ALL
    SELECT 'encounters', unnest(['encounter_id', 'patient_id', 'period_start']), 'not_null', count(*),
           unnest([count(encounter_id), count(patient_id), count(period_start)]) FROM encounters
    UNION ALL
    SELECT 'conditions', unnest(['condition_id', 'patient_id', 'condition_text']), 'not_null', count(*),
           unnest([count(condition_id), count(patient_id), count(condition_text)]) FROM conditions
    UNION ALL
    SELECT 'observations', unnest(['observation_id', 'patient_id', 'observation_text']), 'not_null', count(*),
           unnest([count(observation_id), count(patient_id), count(observation_text)]) FROM observations
    UNION ALL
    SELECT 'clinical_procedures', unnest(['procedure_id', 'patient_id', 'procedure_text']), 'not_null', count(*),
           unnest([count(procedure_id), count(patient_id), count(procedure_text)]) FROM clinical_procedures
)
SELECT table_name, column_name, rule, checked_rows, checked_rows - passing_rows AS failing_rows,
       100 * failing_rows / nullif(checked_rows, 0) AS failing_percent, failing_rows = 0 AS success
FROM measured
