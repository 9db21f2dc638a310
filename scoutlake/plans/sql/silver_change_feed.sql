WITH cutoff AS (SELECT TIMESTAMP '2025-02-15'),
sides AS (
    SELECT 'old' AS side, * FROM {{earlier_silver}}
    UNION ALL
    SELECT 'new', * FROM {{players_cleaned_all_leagues}}
),
pairs AS (
    SELECT
        league_id, player_id, team_id, season,
        any_value(to_json(sides)) FILTER (side = 'old') AS old_row,
        any_value(to_json(sides)) FILTER (side = 'new') AS new_row
    FROM sides
    GROUP BY ALL
)
SELECT
    league_id, player_id, team_id, season,
    CASE WHEN old_row IS NULL THEN 'insert' WHEN new_row IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    -- Keys 2 to 44 are the flat columns.
    CASE WHEN change_type = 'update' THEN coalesce(array_to_string(list_sort(list_filter(
        json_keys(new_row)[2:44], lambda name: (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
    )), ','), '') END AS changed_columns,
    (old_row ->> 'minutes_played')::INT AS old_minutes,
    (new_row ->> 'minutes_played')::INT AS new_minutes
FROM pairs
WHERE changed_columns IS DISTINCT FROM ''
