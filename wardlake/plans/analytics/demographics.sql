-- Shared tables: each patient's latest gender, age and age group.
lifetimes AS (
    SELECT patient_id, gender, birth_date, least(death_date, DATE '2026-01-01') AS until,
           year(until) - year(birth_date) AS years
    FROM patients WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_source DESC) = 1
), people AS (
    SELECT patient_id, gender,
           if(birth_date <= until, years - (birth_date + to_years(years::INT) > until)::INT, NULL)::INT AS age,
           (age // 10 * 10) || '-' || (age // 10 * 10 + 9) AS age_group
    FROM lifetimes
)
