WITH lines AS (FROM landing_lines),
records AS (
    SELECT row_number() OVER (ORDER BY file_path, line_no) AS record_id, run_ts, record.* FROM {{parsed_lines}}
),
latest AS (
    FROM {{cleaned_entries}}
    QUALIFY row_number() OVER (
        PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
)
SELECT * EXCLUDE (record_id, entry_no, run_ts)
FROM {{enriched_lines}}
WHERE league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played > 0
