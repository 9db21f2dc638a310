SELECT
    position,
    season,
    count(*) AS total_players,
    sum(goals_total)::BIGINT AS total_goals,
    sum(assists_total)::BIGINT AS total_assists,
    round(avg(minutes_played)::DECIMAL(38, 9), 0)::DOUBLE AS avg_minutes_played,
    round(avg(rating)::DECIMAL(38, 9), 2)::DOUBLE AS avg_rating,
    round(avg(duel_win_rate)::DECIMAL(38, 9), 2)::DOUBLE AS avg_duel_win_rate,
    round(avg(shot_accuracy_percent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_shot_accuracy
FROM {{player_performance}}
WHERE minutes_played >= 900
GROUP BY position, season
