SELECT * EXCLUDE (record_id, entry_no, run_ts)
FROM {{candidate_lines}}
WHERE league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played > 0
