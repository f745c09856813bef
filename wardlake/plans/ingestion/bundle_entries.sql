-- Shared tables: the entries of all readable files, with the members that the flat tables use.
documents AS (
    SELECT file_path, landing_date, json_valid(content) AS readable,
           json_extract(CASE WHEN json_valid(content) THEN content END, '$.entry[*]') AS entries
    FROM landing_bundles
), numbered AS (
    SELECT file_path, landing_date, generate_subscripts(entries, 1) - 1 AS entry_index,
           json_extract(unnest(entries), '$.resource') AS r
    FROM documents
), texts AS (
    SELECT *, r ->> '$.resourceType' AS resource_type, r ->> '$.id' AS id,
           r ->> '$.subject.reference' AS subject, r ->> '$.encounter.reference' AS encounter,
           r ->> '$.code.text' AS code_text, r ->> '$.code.coding[0].code' AS code, r ->> '$.gender' AS gender,
           list_transform(
               CASE r ->> '$.resourceType'
                   WHEN 'Patient' THEN [r ->> '$.birthDate', r ->> '$.deceasedDateTime']
                   WHEN 'Encounter' THEN [r ->> '$.period.start', r ->> '$.period.end']
                   WHEN 'Observation' THEN [r ->> '$.effectiveDateTime']
                   WHEN 'Procedure' THEN [r ->> '$.performedPeriod.start']
                   ELSE [r ->> '$.authoredOn', r ->> '$.dispenseRequest.validityPeriod.end']
               END,
               lambda t: CASE
                   WHEN regexp_full_match(t, '\d{4}') THEN t || '-01-01T00:00:00Z'
                   WHEN regexp_full_match(t, '\d{4}-\d\d') THEN t || '-01T00:00:00Z'
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN t || 'T00:00:00Z'
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+') THEN t || 'Z'
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN t
               END
           ) AS written
    FROM numbered
), entries AS (
    SELECT *,
           CASE WHEN subject LIKE '%urn:uuid:%' THEN subject[strpos(subject, 'urn:uuid:') + 9:]
                WHEN subject IS NOT NULL THEN '' END AS patient_id,
           CASE WHEN encounter LIKE '%urn:uuid:%' THEN encounter[strpos(encounter, 'urn:uuid:') + 9:]
                WHEN encounter IS NOT NULL THEN '' END AS encounter_id,
           list_transform(written, lambda t: make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))) AS times,
           list_transform(
               written, lambda t: CASE WHEN try_cast(t AS TIMESTAMPTZ) IS NOT NULL THEN try_cast(t[:10] AS DATE) END
           ) AS dates
    FROM texts
)
