SELECT k, count(*) AS classes, min(size) AS smallest_class, count(*) FILTER (size < k) AS classes_below,
       sum(if(size < k, size, 0))::BIGINT AS records_below, records_below / sum(size) AS share_below,
       classes_below = 0 AS k_anonymous
FROM (SELECT count(*) AS size, unnest([2, 5, 10]) AS k FROM study_records GROUP BY age_group, gender, address_zip)
GROUP BY k
