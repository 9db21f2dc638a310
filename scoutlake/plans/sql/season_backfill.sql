WITH cutoff AS (SELECT TIMESTAMP '2024-02-15')
SELECT league_id, player_id, team_id, season, minutes_played, goals_total, assists_total, rating
FROM (
    FROM {{earlier_silver}} WHERE season IS DISTINCT FROM 2023
    UNION ALL
    FROM {{players_cleaned_all_leagues}} WHERE season = 2023
)
