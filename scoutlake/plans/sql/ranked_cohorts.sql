-- The enclosing query's table `members`, normalized, scored and ranked within each value of `cohort`.
WITH normalized AS (
    SELECT
        *,
        count(*) OVER c AS cohort_size,
        (goals_total::DOUBLE - min(goals_total) OVER c) / coalesce(nullif(
            coalesce(nullif(max(goals_total) OVER c, 0), 1)::DOUBLE - min(goals_total) OVER c, 0
        ), 1) * 100 AS normalized_goals,
        (assists_total::DOUBLE - min(assists_total) OVER c) / coalesce(nullif(
            coalesce(nullif(max(assists_total) OVER c, 0), 1)::DOUBLE - min(assists_total) OVER c, 0
        ), 1) * 100 AS normalized_assists,
        CASE WHEN position = 'goalkeeper' THEN (saves::DOUBLE - min(saves) OVER c) / coalesce(nullif(
            coalesce(nullif(max(saves) OVER c, 0), 1)::DOUBLE - min(saves) OVER c, 0
        ), 1) * 100 ELSE 0 END AS normalized_saves
    FROM members
    WINDOW c AS (PARTITION BY cohort)
),
scored AS (
    SELECT
        *,
        list_transform([
            rating, normalized_goals, normalized_assists, normalized_saves,
            shot_accuracy_percent, pass_accuracy_percent, duel_win_rate, dribble_success_rate
        ], lambda input: coalesce(input, 0)) AS inputs,
        -- The standard weights of those inputs, in percent.
        CASE position
            WHEN 'attacker' THEN [20, 35, 10, 0, 15, 5, 5, 10]
            WHEN 'midfielder' THEN [20, 15, 25, 0, 5, 20, 10, 5]
            WHEN 'defender' THEN [25, 0, 5, 0, 0, 30, 40, 0]
            WHEN 'goalkeeper' THEN [40, 0, 0, 35, 0, 15, 10, 0]
            ELSE [0, 0, 0, 0, 0, 0, 0, 0]
        END AS percents,
        list_dot_product(inputs, percents::DOUBLE[]) / 100 AS composite_score
    FROM normalized
)
SELECT
    *,
    (rank() OVER (
        PARTITION BY cohort ORDER BY composite_score::DECIMAL(38, 9) DESC, rating DESC NULLS LAST, minutes_played DESC
    ))::INT AS performance_rank
FROM scored
