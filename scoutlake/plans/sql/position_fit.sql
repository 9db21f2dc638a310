SELECT
    player_id, team_id, season, position,
    unnest(['attacker', 'midfielder', 'defender', 'goalkeeper']) AS scored_as,
    -- The standard weights of those positions, in percent.
    list_dot_product(inputs, unnest([
        [20, 35, 10, 0, 15, 5, 5, 10],
        [20, 15, 25, 0, 5, 20, 10, 5],
        [25, 0, 5, 0, 0, 30, 40, 0],
        [40, 0, 0, 35, 0, 15, 10, 0]
    ])::DOUBLE[]) / 100 AS composite_score
FROM {{standard_ranking}}
