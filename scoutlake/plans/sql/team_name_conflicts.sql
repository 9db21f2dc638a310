SELECT
    team_id,
    team_name,
    count(*) OVER (PARTITION BY team_id) AS names_of_id,
    count(*) OVER (PARTITION BY team_name) AS ids_of_name,
    count(*) AS entries,
    min(season) AS first_season,
    max(season) AS last_season
FROM {{flatten_entries}}
WHERE team_id IS NOT NULL AND team_name IS NOT NULL
GROUP BY team_id, team_name
QUALIFY names_of_id > 1 OR ids_of_name > 1
