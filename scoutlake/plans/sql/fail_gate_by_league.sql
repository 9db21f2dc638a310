SELECT
    league_id,
    count(*) AS candidates,
    count(*) - count(player_id) AS null_ids,
    CASE WHEN null_ids > 0 THEN 'failed' ELSE 'published' END AS status,
    CASE WHEN null_ids > 0 THEN 0 ELSE count(*) FILTER (minutes_played > 0) END AS published_rows
FROM {{candidate_lines}}
WHERE league_id IS NOT NULL
GROUP BY league_id
