WITH requests AS (
    SELECT account_id, requested_at, true AS is_lookup FROM (SELECT DISTINCT * FROM league_responses)
    UNION ALL
    SELECT account_id, requested_at, true FROM (SELECT DISTINCT * FROM team_responses)
    UNION ALL
    SELECT account_id, requested_at, false FROM (SELECT DISTINCT * FROM player_pages)
),
rated AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY account_id ORDER BY epoch_us(requested_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS in_minute
    FROM requests
)
SELECT
    account_id,
    requested_at::DATE AS request_date,
    count(*) FILTER (is_lookup) AS lookups,
    count(*) FILTER (NOT is_lookup) AS page_requests,
    max(in_minute) AS peak_per_minute,
    count(*) > 100 AS over_quota,
    max(in_minute) > 10 AS over_rate
FROM rated
GROUP BY account_id, request_date
