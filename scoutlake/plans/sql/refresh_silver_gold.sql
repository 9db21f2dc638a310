SELECT table_name, layer, row_count, goals::BIGINT AS goals, assists::BIGINT AS assists
FROM (
    SELECT 'players_cleaned', 'silver', count(*), sum(goals_total), sum(assists_total)
    FROM {{players_cleaned}}
    UNION ALL
    SELECT 'player_performance', 'gold', count(*), sum(goals_total), sum(assists_total)
    FROM {{player_performance}}
    UNION ALL
    SELECT 'player_ranking', 'gold', count(*), sum(goals_total), sum(assists_total)
    FROM {{player_ranking}}
    UNION ALL
    SELECT 'team_nationality_contribution', 'gold', count(*), sum(total_goals), sum(total_assists)
    FROM {{team_nationality_contribution}}
    UNION ALL
    SELECT 'position_performance_breakdown', 'gold', count(*), sum(total_goals), sum(total_assists)
    FROM {{position_performance_breakdown}}
    UNION ALL
    SELECT 'league_nationality_summary', 'gold', count(*), sum(total_goals), sum(total_assists)
    FROM {{league_nationality_summary}}
) AS totals(table_name, layer, row_count, goals, assists)
