WITH checked AS {{candidate_lines}}
SELECT
    league_id, player_id, team_id, season, rule, action, record_id,
    league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played > 0 AS kept
FROM {{silver_rules}} JOIN {{rule_results}} USING (rule_no)
WHERE NOT ok
