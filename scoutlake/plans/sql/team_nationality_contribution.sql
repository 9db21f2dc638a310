SELECT
    team_name,
    season,
    count(*) AS total_players,
    sum(goals_total)::BIGINT AS total_goals,
    sum(assists_total)::BIGINT AS total_assists,
    sum(minutes_played)::BIGINT AS total_minutes,
    round(avg(rating)::DECIMAL(38, 9), 2)::DOUBLE AS avg_rating,
    round(avg(pass_accuracy_percent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pass_accuracy
FROM {{player_performance}}
GROUP BY team_name, season
