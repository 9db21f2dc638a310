WITH per_set AS (
    SELECT *, unnest((SELECT list(DISTINCT set_name) FROM weight_sets)) AS set_name FROM {{standard_ranking}}
),
rescored AS (
    SELECT
        r.* EXCLUDE (composite_score, performance_rank),
        r.performance_rank AS standard_rank,
        list_dot_product(inputs, list_transform(
            [w_rating, w_goals, w_assists, w_saves, w_shot_accuracy, w_pass_accuracy, w_duel_win, w_dribble_success],
            lambda weight: coalesce(weight, 0)
        )) AS composite_score
    FROM per_set AS r LEFT JOIN weight_sets AS w ON w.set_name = r.set_name AND w.position_name = r.position
)
SELECT
    set_name, player_id, team_id, season, composite_score,
    (rank() OVER (
        PARTITION BY set_name
        ORDER BY composite_score::DECIMAL(38, 9) DESC, rating DESC NULLS LAST, minutes_played DESC
    ))::INT AS performance_rank,
    standard_rank,
    standard_rank - performance_rank AS places_gained
FROM rescored
