SELECT DISTINCT * FROM observations
QUALIFY observation_id IS NULL OR file_source = max(file_source) OVER (PARTITION BY observation_id)
