SELECT
    count(*) AS total_players,
    sum(goals_total)::BIGINT AS total_goals,
    sum(assists_total)::BIGINT AS total_assists,
    sum(minutes_played)::BIGINT AS total_minutes_played,
    round(avg(rating)::DECIMAL(38, 9), 2)::DOUBLE AS avg_player_rating,
    round(avg(pass_accuracy_percent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pass_accuracy,
    round(avg(duel_win_rate)::DECIMAL(38, 9), 2)::DOUBLE AS avg_duel_win_rate,
    sum(yellow_cards)::BIGINT AS total_yellow_cards,
    sum(red_cards)::BIGINT AS total_red_cards
FROM {{player_performance}}
