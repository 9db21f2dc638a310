-- The enclosing query's table `latest` with counters filled and rates added.
SELECT
    *,
    CASE WHEN shots_total > 0 THEN shots_on_target / shots_total * 100 END AS shot_accuracy_percent,
    CASE WHEN dribble_attempts > 0 THEN dribbles_successful / dribble_attempts * 100 END AS dribble_success_rate,
    CASE WHEN duels_total > 0 THEN duels_won / duels_total * 100 END AS duel_win_rate,
    CASE WHEN shots_total > 0 THEN goals_total / shots_total * 100 END AS goal_conversion_rate,
    CASE WHEN goals_total > 0 THEN minutes_played / goals_total END AS minutes_per_goal
FROM (
    SELECT * REPLACE (
        coalesce(appearances, 0) AS appearances, coalesce(lineups, 0) AS lineups,
        coalesce(minutes_played, 0) AS minutes_played,
        coalesce(sub_in, 0) AS sub_in, coalesce(sub_out, 0) AS sub_out,
        coalesce(goals_total, 0) AS goals_total, coalesce(assists_total, 0) AS assists_total,
        coalesce(shots_total, 0) AS shots_total, coalesce(shots_on_target, 0) AS shots_on_target,
        coalesce(penalties_scored, 0) AS penalties_scored, coalesce(penalties_missed, 0) AS penalties_missed,
        coalesce(passes_total, 0) AS passes_total, coalesce(key_passes, 0) AS key_passes,
        coalesce(dribble_attempts, 0) AS dribble_attempts, coalesce(dribbles_successful, 0) AS dribbles_successful,
        coalesce(duels_total, 0) AS duels_total, coalesce(duels_won, 0) AS duels_won,
        coalesce(tackles_total, 0) AS tackles_total, coalesce(interceptions, 0) AS interceptions,
        coalesce(blocks, 0) AS blocks,
        coalesce(fouls_committed, 0) AS fouls_committed, coalesce(fouls_drawn, 0) AS fouls_drawn,
        coalesce(yellow_cards, 0) AS yellow_cards, coalesce(red_cards, 0) AS red_cards,
        coalesce(goals_conceded, 0) AS goals_conceded, coalesce(saves, 0) AS saves,
        coalesce(penalties_saved, 0) AS penalties_saved
    )
    FROM latest
)
