WITH RECURSIVE parents AS (
    SELECT DISTINCT source_code AS child, target_code AS parent FROM knowledge_edges WHERE relation = 'is_a'
), walks AS (
    SELECT DISTINCT [child] AS path FROM parents
    UNION ALL
    SELECT list_append(path, parent) FROM walks JOIN parents ON child = path[-1] WHERE NOT list_contains(path, parent)
)
SELECT path[1] AS code, path[-1] AS ancestor, min(len(path) - 1)::INT AS distance
FROM walks WHERE len(path) > 1 GROUP BY ALL
