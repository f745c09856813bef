WITH links AS (SELECT source_code AS code, target_code AS domain FROM knowledge_edges WHERE relation = 'in_domain'),
had AS (SELECT DISTINCT patient_id, domain, 1 AS has FROM conditions JOIN links USING (code)),
cells AS (
    SELECT patient_id, unnest((SELECT list(DISTINCT domain) FROM links)) AS domain
    FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL)
), indicators AS (
    SELECT patient_id, domain, coalesce(has, 0) AS has FROM cells LEFT JOIN had USING (patient_id, domain)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, sum(a.has * b.has)::BIGINT AS patients_both,
       if(var_pop(a.has) * var_pop(b.has) > 0, corr(a.has, b.has), NULL) AS pearson
FROM indicators a JOIN indicators b USING (patient_id) GROUP BY ALL
