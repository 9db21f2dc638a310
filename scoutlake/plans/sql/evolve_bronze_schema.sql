WITH documented AS (
    SELECT replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path
    FROM (
        SELECT json_group_structure(json_object('player', player, 'statistics', statistics)) AS shape FROM raw_players
    ), json_tree(shape)
),
new_values AS (FROM {{landed_values}} ANTI JOIN documented USING (path) WHERE kind <> 'NULL'),
seen AS (FROM new_values QUALIFY run_ts = min(run_ts) OVER (PARTITION BY path))
SELECT
    path,
    data_type,
    min(run_ts) AS first_run_ts,
    count(DISTINCT line) FILTER (
        data_type IN ('string', lower(kind)) OR (kind LIKE '%BIGINT' AND data_type IN ('bigint', 'double'))
    ) AS rows_filled,
    (SELECT count(*) FROM landing_lines WHERE regexp_matches(line_text, '\S')) - rows_filled AS rows_null
FROM {{typed_leaves}} JOIN new_values USING (path)
GROUP BY path, data_type
