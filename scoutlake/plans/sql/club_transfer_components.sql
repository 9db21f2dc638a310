WITH ties AS (
    SELECT DISTINCT team_id AS node, player_id AS via FROM {{players_cleaned_all_leagues}} WHERE team_id IS NOT NULL
),
markets AS {{least_linked_nodes}},
sizes AS (
    SELECT component, count(DISTINCT node) AS market_teams, count(DISTINCT via) AS market_players
    FROM ties JOIN markets USING (node)
    GROUP BY component
)
SELECT node AS team_id, component AS market_id, market_teams, market_players FROM markets JOIN sizes USING (component)
