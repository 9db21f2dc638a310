-- Each row of the enclosing query's table `checked` with the result of each of the silver rules.
SELECT
    *,
    unnest(range(1, 8)) AS rule_no,
    unnest([
        player_id IS NOT NULL,
        minutes_played > 0,
        shots_on_target <= shots_total,
        dribbles_successful <= dribble_attempts,
        duels_won <= duels_total,
        coalesce(pass_accuracy_percent BETWEEN 0 AND 100, true),
        appearances = 0 OR minutes_played > 0
    ]) AS ok
FROM checked
