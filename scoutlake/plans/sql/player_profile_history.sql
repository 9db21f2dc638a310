WITH observations AS (
    SELECT *, (player_id, player_name, nationality, height_cm, weight_kg) AS profile
    FROM {{cleaned_players}}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY player_id, run_ts)
),
changes AS (
    FROM observations QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY player_id ORDER BY run_ts)
)
SELECT
    player_id,
    (row_number() OVER history)::INT AS version,
    player_name, nationality, height_cm, weight_kg,
    run_ts AS valid_from,
    lead(run_ts) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY player_id ORDER BY run_ts)
