WITH texts AS (
    SELECT
        unnest(['nationality', 'team_name', 'league_name', 'position']) AS field,
        unnest([player.nationality, e.team.name, e.league.name, e.games.position]) AS spelling
    FROM (SELECT player, unnest(statistics) AS e FROM raw_players)
    WHERE e IS NOT NULL
)
SELECT
    field,
    spelling,
    count(*) AS entries,
    lower(trim(spelling, ' ')) AS cleaned,
    regexp_matches(cleaned, '^\s|\s$') AS padded
FROM texts
WHERE spelling IS NOT NULL
GROUP BY field, spelling
