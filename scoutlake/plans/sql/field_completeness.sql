SELECT season, field, entries, entries - filled AS "nulls", (entries - filled) / entries * 100 AS null_percent
FROM (
    UNPIVOT (
        SELECT season, count(*) AS entries, count(COLUMNS(* EXCLUDE (record_id, entry_no, run_ts, season)))
        FROM {{flatten_entries}}
        GROUP BY season
    ) ON COLUMNS(* EXCLUDE (season, entries)) INTO NAME field VALUE filled
)
