-- The latest entry of every stat line, before any rule has acted.
WITH latest AS (
    FROM {{flatten_entries}}
    QUALIFY row_number() OVER (
        PARTITION BY league_id, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
)
FROM {{enriched_lines}}
