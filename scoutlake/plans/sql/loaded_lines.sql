-- What the loading jobs show of each row of the enclosing query's table `lines`.
SELECT
    run_ts,
    record.player.id AS player_id,
    record.player.name AS player_name,
    record.player.age AS age,
    len(record.statistics)::INT AS entries,
    list_sum(list_transform(record.statistics, lambda e: e.games.minutes))::BIGINT AS minutes,
    CASE WHEN fault IS NOT NULL THEN line_text END AS _rescued_data
FROM {{parsed_lines}}
