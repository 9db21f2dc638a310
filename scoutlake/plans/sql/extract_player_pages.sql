SELECT
    run_id,
    team_id,
    CASE
        WHEN bool_or(page_class IS NULL) THEN 'failed'
        WHEN bool_or(page_class = 'hard_limit') THEN 'capped'
        ELSE 'complete'
    END AS outcome,
    max(expected) AS pages_expected,
    count(*) FILTER (page_class IN ('data', 'empty')) AS pages_read,
    sum(requests)::BIGINT AS requests,
    coalesce(sum(records), 0)::BIGINT AS records
FROM {{roster_walk}}
GROUP BY run_id, team_id
