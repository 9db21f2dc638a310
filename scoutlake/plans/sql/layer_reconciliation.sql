WITH classed AS (
    SELECT
        *,
        CASE
            WHEN row_number() OVER (
                PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
            ) > 1 THEN 'superseded'
            WHEN league_id IS NULL OR player_id IS NULL THEN 'quarantined'
            WHEN minutes_played > 0 THEN 'silver'
            ELSE 'inactive'
        END AS fate
    FROM {{flatten_entries}}
)
SELECT
    league_id,
    count(*) AS entries,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'inactive') AS inactive,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    count(*) FILTER (fate = 'silver' AND nationality = 'colombia') AS cohort_rows,
    count(*) FILTER (fate = 'silver' AND nationality = 'colombia' AND minutes_played >= 900) AS qualified_rows
FROM classed
GROUP BY league_id
