WITH {{ plans/modules/module_states }}
SELECT file_id, code_system, code, code_system IN ('ICD-10-CM', 'SNOMED-CT', 'LOINC', 'RxNorm') AS allowed_system,
       states,
       len(list_filter(string_split(run_stdout, chr(10)), lambda line: line = 'CODE ' || code_system || ' ' || code))
           ::INT AS times_seen
FROM (
    SELECT file_id, code_system, code, count(DISTINCT state_name)::INT AS states
    FROM codes WHERE code_system IS NOT NULL AND code IS NOT NULL GROUP BY ALL
) JOIN module_files USING (file_id)
