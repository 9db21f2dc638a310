SELECT
    l.run_id,
    l.league_id,
    t.team_id,
    replace(lower(l.league_name), ' ', '_') || '_' || l.season AS folder,
    CASE WHEN l.league_id IS NULL THEN 'no_league' WHEN t.team_id IS NULL THEN 'no_teams' ELSE 'ok' END AS status
FROM {{resolve_league}} AS l
LEFT JOIN {{list_teams}} AS t ON t.run_id = l.run_id AND l.league_id IS NOT NULL
