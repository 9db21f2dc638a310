-- The leaf paths among the enclosing query's table `seen`, with their types.
WITH paths AS (
    SELECT path, coalesce(list(DISTINCT kind) FILTER (kind <> 'NULL'), []) AS kinds FROM seen GROUP BY path
),
leaves AS (FROM paths WHERE kinds NOT IN (['OBJECT'], ['ARRAY']))
SELECT
    path,
    CASE
        WHEN kinds = [] THEN 'string'
        WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
        WHEN kinds = ['BOOLEAN'] THEN 'boolean'
        ELSE 'string'
    END AS data_type
FROM leaves AS leaf
WHERE NOT EXISTS (
    FROM leaves AS above WHERE starts_with(leaf.path, above.path || '.') OR starts_with(leaf.path, above.path || '[')
)
