WITH members AS {{target_members}}
SELECT cohort AS target_id, player_id, team_id, season, player_name, position, composite_score, performance_rank
FROM {{ranked_cohorts}}
