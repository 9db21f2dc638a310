WITH snapshots AS (
    SELECT
        roster_team_id, roster_season, run_ts,
        list_distinct(list(player.id)) AS members,
        lag(members) OVER roster AS previous_members,
        lag(run_ts) OVER roster AS previous_run_ts
    FROM raw_players
    GROUP BY roster_team_id, roster_season, run_ts
    WINDOW roster AS (PARTITION BY roster_team_id, roster_season ORDER BY run_ts)
)
SELECT
    roster_team_id, roster_season, run_ts, player_id,
    CASE WHEN list_contains(members, player_id) THEN 'joined' ELSE 'left' END AS change_type,
    previous_run_ts
FROM (SELECT *, unnest(list_concat(members, previous_members)) AS player_id FROM snapshots)
WHERE list_contains(members, player_id) <> list_contains(previous_members, player_id)
