WITH measured AS (
    SELECT record_id, count(*) OVER (PARTITION BY age_group, gender, address_zip) AS class_size,
           abs(pressure - median(pressure) OVER ()) AS distance
    FROM (SELECT *, if(isfinite(systolic_bp), systolic_bp, NULL) AS pressure FROM study_records)
)
SELECT record_id, class_size, coalesce(distance > 5.19 * median(distance) OVER (), false) AS outlier,
       CASE WHEN outlier OR class_size < 5 THEN 'high' WHEN class_size < 20 THEN 'medium' ELSE 'low' END
           AS sensitivity_class
FROM measured
