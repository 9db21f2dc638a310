-- Silver for all leagues from the records loaded before the enclosing query's `cutoff`.
WITH records AS (FROM raw_players WHERE loaded_at < (FROM cutoff)),
latest AS (
    FROM {{cleaned_entries}}
    QUALIFY row_number() OVER (
        PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
)
SELECT * EXCLUDE (record_id, entry_no, run_ts)
FROM {{enriched_lines}}
WHERE league_id IS NOT NULL AND player_id IS NOT NULL AND minutes_played > 0
