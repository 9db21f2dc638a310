SELECT
    nationality,
    team_name,
    season,
    count(*) AS total_players,
    sum(goals_total)::BIGINT AS total_goals,
    sum(assists_total)::BIGINT AS total_assists,
    sum(minutes_played)::BIGINT AS total_minutes
FROM {{players_cleaned}}
GROUP BY ALL
