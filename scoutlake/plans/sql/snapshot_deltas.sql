WITH snapshots AS (
    FROM {{flatten_entries}}
    WHERE league_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, player_id, team_id, season, run_ts ORDER BY record_id DESC, entry_no DESC
    ) = 1
)
SELECT
    league_id, player_id, team_id, season, run_ts,
    lag(run_ts) OVER line AS previous_run_ts,
    coalesce(minutes_played, 0)::BIGINT - lag(coalesce(minutes_played, 0)) OVER line AS minutes_gained,
    coalesce(goals_total, 0)::BIGINT - lag(coalesce(goals_total, 0)) OVER line AS goals_gained,
    coalesce(assists_total, 0)::BIGINT - lag(coalesce(assists_total, 0)) OVER line AS assists_gained,
    minutes_gained < 0 OR goals_gained < 0 OR assists_gained < 0 AS corrected
FROM snapshots
WINDOW line AS (PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts)
QUALIFY minutes_gained <> 0 OR goals_gained <> 0 OR assists_gained <> 0
