SELECT
    player_id,
    season,
    count(DISTINCT team_id) AS teams,
    count(DISTINCT league_id) AS competitions,
    sum(minutes_played)::BIGINT AS minutes,
    sum(goals_total)::BIGINT AS goals,
    sum(assists_total)::BIGINT AS assists,
    weighted_avg(rating, minutes_played) AS rating,
    CASE WHEN sum(shots_total) > 0 THEN sum(shots_on_target) / sum(shots_total) * 100 END AS shot_accuracy_percent,
    CASE WHEN sum(duels_total) > 0 THEN sum(duels_won) / sum(duels_total) * 100 END AS duel_win_rate,
    CASE
        WHEN max(minutes_played) >= 900 THEN 'alone' WHEN sum(minutes_played) >= 900 THEN 'combined' ELSE 'no'
    END AS qualifies
FROM {{players_cleaned_all_leagues}}
GROUP BY player_id, season
