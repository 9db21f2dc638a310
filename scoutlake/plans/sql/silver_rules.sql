FROM (VALUES
    (1, 'valid_player_id', 'fail'),
    (2, 'active_players_only', 'drop'),
    (3, 'valid_shot_consistency', 'warn'),
    (4, 'valid_dribble_consistency', 'warn'),
    (5, 'valid_duel_consistency', 'warn'),
    (6, 'valid_pass_accuracy', 'warn'),
    (7, 'valid_minutes_if_appeared', 'warn')
) AS rules(rule_no, rule, action)
