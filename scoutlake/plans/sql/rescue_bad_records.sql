WITH lines AS (FROM landing_lines)
SELECT file_path, line_no, run_ts, fault AS reason, record.player.id AS player_id, line_text AS _rescued_data
FROM {{parsed_lines}}
WHERE fault IS NOT NULL
