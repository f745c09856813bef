SELECT patient_id, code, try_cast(value AS DOUBLE) AS latest_value, effective_date, file_source
FROM observations
WHERE patient_id IS NOT NULL AND code IS NOT NULL AND effective_date IS NOT NULL
  AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
QUALIFY row_number() OVER (
    PARTITION BY patient_id, code ORDER BY effective_date DESC, file_source DESC, latest_value DESC
) = 1
