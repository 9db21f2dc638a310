WITH loaded AS (
    SELECT
        run_id, roster_team_id AS team_id,
        count(*) AS records, count(DISTINCT page) AS pages, count(_rescued_data) AS rescued
    FROM raw_players
    GROUP BY ALL
),
listed AS (FROM {{list_teams}} WHERE run_id IN (SELECT run_id FROM loaded))
SELECT
    run_id,
    team_id,
    CASE
        WHEN loaded.run_id IS NULL THEN 'missing' WHEN listed.run_id IS NULL THEN 'unlisted' ELSE 'loaded'
    END AS status,
    coalesce(records, 0) AS records,
    coalesce(pages, 0) AS pages,
    coalesce(rescued, 0) AS rescued
FROM loaded FULL JOIN listed USING (run_id, team_id)
