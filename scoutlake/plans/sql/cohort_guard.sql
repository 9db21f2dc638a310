WITH bounds AS (
    SELECT
        cohort AS target_id,
        count(*) AS members,
        min(goals_total)::DOUBLE AS goals_min,
        coalesce(nullif(max(goals_total), 0), 1)::DOUBLE AS goals_max,
        coalesce(nullif(goals_max - goals_min, 0), 1) AS goals_range,
        min(assists_total)::DOUBLE AS assists_min,
        coalesce(nullif(max(assists_total), 0), 1)::DOUBLE AS assists_max,
        coalesce(nullif(assists_max - assists_min, 0), 1) AS assists_range,
        min(saves)::DOUBLE AS saves_min,
        coalesce(nullif(max(saves), 0), 1)::DOUBLE AS saves_max,
        coalesce(nullif(saves_max - saves_min, 0), 1) AS saves_range
    FROM {{target_members}}
    GROUP BY cohort
)
SELECT
    target_id,
    CASE WHEN members > 0 THEN 'ok' ELSE 'empty' END AS status,
    coalesce(members, 0) AS qualified,
    bounds.* EXCLUDE (target_id, members)
FROM cohort_targets LEFT JOIN bounds USING (target_id)
