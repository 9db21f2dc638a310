WITH entries AS (
    SELECT *, unnest([1, 2, 3]) AS refresh_no
    FROM {{flatten_entries}} JOIN (SELECT record_id, loaded_at FROM raw_players) USING (record_id)
    WHERE league_id IS NOT NULL
),
latest AS (
    FROM entries
    WHERE refresh_no = 3 OR loaded_at < [TIMESTAMP '2023-02-15', TIMESTAMP '2025-02-15'][refresh_no]
    QUALIFY row_number() OVER (
        PARTITION BY refresh_no, league_id, player_id, team_id, season
        ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
),
checked AS {{enriched_lines}},
counts AS (
    SELECT refresh_no, league_id, rule, action, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
    FROM {{silver_rules}} JOIN {{rule_results}} USING (rule_no)
    GROUP BY ALL
),
verdicts AS (
    SELECT
        refresh_no,
        league_id,
        CASE WHEN bool_or(action = 'fail' AND failed > 0) THEN 'failed' ELSE 'published' END AS status,
        CASE WHEN status = 'published' THEN max(passed) FILTER (action = 'drop') END AS published
    FROM counts
    GROUP BY refresh_no, league_id
)
SELECT
    counts.*,
    status,
    coalesce(last_value(published IGNORE NULLS) OVER (PARTITION BY league_id ORDER BY refresh_no), 0) AS silver_rows
FROM counts JOIN verdicts USING (refresh_no, league_id)
