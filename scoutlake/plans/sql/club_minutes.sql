SELECT player_id, season, team_id, sum(minutes_played)::BIGINT AS played
FROM {{players_cleaned_all_leagues}}
WHERE team_id IS NOT NULL AND season IS NOT NULL
GROUP BY ALL
