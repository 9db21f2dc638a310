WITH lines AS (
    SELECT
        run_ts, run_id, team_id AS roster_team_id, try_cast(season AS INT) AS roster_season, page,
        unnest(json_extract(answer, '$.response[*]'))::VARCHAR AS line_text,
        unnest(range(records)) AS place
    FROM {{roster_walk}} SEMI JOIN {{preflight_targets}} USING (run_id, team_id)
    WHERE page_class = 'data'
),
records AS (
    SELECT row_number() OVER (ORDER BY run_id, roster_team_id, page, place) AS record_id, * EXCLUDE (record), record.*
    FROM {{parsed_lines}}
),
latest AS (
    FROM {{cleaned_entries}}
    QUALIFY row_number() OVER (
        PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
)
SELECT
    league_id, player_id, team_id, season, player_name, minutes_played, coalesce(goals_total, 0) AS goals_total, rating,
    run_id, latest.run_ts, roster_team_id, roster_season, page
FROM latest JOIN records USING (record_id)
WHERE league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played > 0
