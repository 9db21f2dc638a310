WITH lines AS (
    SELECT run_ts, unnest(json_extract(answer, '$.response[*]'))::VARCHAR AS line_text
    FROM {{roster_walk}} SEMI JOIN {{preflight_targets}} USING (run_id, team_id)
    WHERE page_class = 'data'
)
SELECT * EXCLUDE (_rescued_data), _rescued_data IS NOT NULL AS rescued FROM {{loaded_lines}}
