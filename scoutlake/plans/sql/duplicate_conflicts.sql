WITH latest AS (
    FROM {{flatten_entries}}
    WHERE league_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY league_id, player_id, team_id, season)
)
SELECT
    league_id, player_id, team_id, season, run_ts,
    count(*) AS copies,
    min(minutes_played) AS min_minutes_played,
    max(minutes_played) AS max_minutes_played,
    min(goals_total) AS min_goals_total,
    max(goals_total) AS max_goals_total,
    min(assists_total) AS min_assists_total,
    max(assists_total) AS max_assists_total
FROM {{enriched_lines}}
GROUP BY ALL
HAVING count(DISTINCT (minutes_played, goals_total, assists_total)) > 1
