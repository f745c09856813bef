SELECT image_id, minio_path, octet_length(content) AS byte_count, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY content) AS copies
FROM (SELECT DISTINCT * FROM retinal_images WHERE content IS NOT NULL)
