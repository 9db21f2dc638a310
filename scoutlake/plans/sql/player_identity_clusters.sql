WITH people AS {{cleaned_players}},
ties AS (
    SELECT player_id AS node, CASE WHEN photo <> '' THEN [photo] END AS via FROM people
    UNION
    SELECT player_id, [lower(first_name), lower(last_name), nationality, height_cm::VARCHAR]
    FROM people
    WHERE first_name <> '' AND last_name <> '' AND nationality <> '' AND height_cm IS NOT NULL
)
SELECT node AS player_id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {{least_linked_nodes}}
