WITH history AS {{flatten_entries}},
landed AS (
    WITH lines AS {{landed_lines}},
    records AS (SELECT NULL::BIGINT AS record_id, run_ts, record.* FROM {{parsed_lines}})
    FROM {{cleaned_entries}}
),
entries AS (
    SELECT * EXCLUDE (record_id, entry_no) FROM (FROM history UNION ALL FROM landed) WHERE league_id = 135
),
latest AS (SELECT DISTINCT ON (player_id, team_id, season) * FROM entries ORDER BY ALL DESC NULLS LAST),
members AS (
    SELECT *, 0 AS cohort FROM {{enriched_lines}} WHERE nationality = 'colombia' AND minutes_played >= 900
),
ranking AS {{ranked_cohorts}}
FROM {{shown_ranking}}
