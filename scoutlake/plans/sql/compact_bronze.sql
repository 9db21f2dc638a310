WITH marked AS (
    SELECT
        record_id, player.id AS player_id, roster_team_id, roster_season, run_ts,
        player IS DISTINCT FROM lag(player) OVER roster
            OR statistics IS DISTINCT FROM lag(statistics) OVER roster AS kept
    FROM raw_players
    WHERE player.id IS NOT NULL AND _rescued_data IS NULL
    WINDOW roster AS (PARTITION BY player.id, roster_team_id, roster_season ORDER BY run_ts, record_id)
),
assigned AS (
    SELECT
        *,
        last_value(CASE WHEN kept THEN record_id END IGNORE NULLS) OVER (
            PARTITION BY player_id, roster_team_id, roster_season ORDER BY run_ts, record_id
        ) AS kept_id
    FROM marked
)
SELECT kept_id AS record_id, player_id, min(run_ts) AS run_ts, max(run_ts) AS last_run_ts, count(*) AS copies
FROM assigned
GROUP BY kept_id, player_id
UNION ALL
SELECT record_id, player.id, run_ts, run_ts, 1 FROM raw_players WHERE player.id IS NULL OR _rescued_data IS NOT NULL
