SELECT
    run_id,
    count(*) AS records,
    count(*) FILTER (coalesce(list_count(statistics), 0) = 0) AS records_without_entries,
    coalesce(sum(len(statistics) - list_count(statistics)), 0)::BIGINT AS null_elements,
    coalesce(sum(list_count(statistics)), 0)::BIGINT AS entries
FROM raw_players
GROUP BY run_id
