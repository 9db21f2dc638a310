SELECT league_id, player_id, team_id, season, run_ts AS qualified_at, nationality, minutes_played
FROM {{flatten_entries}}
WHERE league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played >= 900
QUALIFY row_number() OVER (PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts, record_id, entry_no) = 1
