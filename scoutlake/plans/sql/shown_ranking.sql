-- The enclosing query's table `ranking` as the gold table shows it.
SELECT
    performance_rank, player_name, team_name, position, appearances, minutes_played, goals_total, assists_total,
    TRY_CAST(goals_total::BIGINT + assists_total AS INT) AS goal_contributions,
    round(composite_score::DECIMAL(38, 9), 2)::DOUBLE AS composite_score,
    round(rating::DECIMAL(38, 9), 2)::DOUBLE AS rating,
    round(normalized_goals::DECIMAL(38, 9), 1)::DOUBLE AS normalized_goals,
    round(normalized_assists::DECIMAL(38, 9), 1)::DOUBLE AS normalized_assists,
    round(duel_win_rate::DECIMAL(38, 9), 1)::DOUBLE AS duel_win_rate,
    pass_accuracy_percent,
    round(shot_accuracy_percent::DECIMAL(38, 9), 1)::DOUBLE AS shot_accuracy_percent,
    round(dribble_success_rate::DECIMAL(38, 9), 1)::DOUBLE AS dribble_success_rate
FROM ranking
