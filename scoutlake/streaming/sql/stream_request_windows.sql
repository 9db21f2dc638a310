SELECT
    account_id,
    date_trunc('minute', requested_at) - to_minutes(back) AS window_start,
    count(*) AS requests,
    count(*) FILTER (page_class IN ('transient', 'broken')) AS failures,
    count(*) FILTER (page_class = 'hard_limit') AS capped,
    sum(records)::BIGINT AS records
FROM (SELECT *, unnest(range(5)) AS back FROM {{classed_answers}})
GROUP BY account_id, window_start
