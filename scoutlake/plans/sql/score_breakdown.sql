SELECT *, metric_value * weight AS points
FROM (
    SELECT
        player_id, team_id, season,
        unnest([
            'rating', 'goals', 'assists', 'saves', 'shot_accuracy', 'pass_accuracy', 'duel_win', 'dribble_success'
        ]) AS metric,
        position,
        unnest(inputs) AS metric_value,
        unnest(percents) / 100 AS weight
    FROM {{standard_ranking}}
)
