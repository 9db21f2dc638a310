-- Each distinct page request with its class.
WITH answers AS (
    SELECT DISTINCT
        * EXCLUDE (body),
        CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body END AS answer
    FROM player_pages
)
SELECT
    *,
    CASE
        WHEN answer IS NULL THEN 'broken'
        WHEN contains((answer -> '$.errors')::VARCHAR, 'Page parameter') THEN 'hard_limit'
        WHEN (answer -> '$.errors')::VARCHAR NOT IN ('null', '""', '[]', '{}') THEN 'transient'
        WHEN json_array_length(answer, '$.response') > 0 THEN 'data'
        ELSE 'empty'
    END AS page_class,
    (CASE WHEN page_class = 'data' THEN json_array_length(answer, '$.response') ELSE 0 END)::INT AS records,
    CASE
        WHEN json_type(answer, '$.paging.total') LIKE '%BIGINT' THEN TRY_CAST(answer ->> '$.paging.total' AS BIGINT)
    END AS paging_total
FROM answers
