WITH earlier AS (
    WITH cutoff AS (SELECT TIMESTAMP '2025-01-15'),
    members AS (
        SELECT *, 0 AS cohort
        FROM {{earlier_silver}}
        WHERE league_id = 135 AND nationality = 'colombia' AND minutes_played >= 900
    )
    FROM {{ranked_cohorts}}
)
SELECT
    coalesce(o.player_id, n.player_id) AS player_id,
    coalesce(o.team_id, n.team_id) AS team_id,
    coalesce(o.season, n.season) AS season,
    o.performance_rank AS old_rank,
    n.performance_rank AS new_rank,
    o.composite_score AS old_score,
    n.composite_score AS new_score,
    CASE
        WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same'
    END AS movement
FROM earlier AS o
FULL JOIN {{standard_ranking}} AS n
    ON o.player_id = n.player_id
    AND o.team_id IS NOT DISTINCT FROM n.team_id
    AND o.season IS NOT DISTINCT FROM n.season
