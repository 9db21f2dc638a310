WITH gaps AS (
    SELECT
        *,
        epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY account_id ORDER BY requested_at)) AS gap
    FROM (SELECT DISTINCT request_id, account_id, requested_at, run_id, team_id FROM player_pages)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY account_id ORDER BY requested_at) AS session_no
    FROM gaps
)
SELECT
    account_id,
    min(requested_at) AS first_request,
    max(requested_at) AS last_request,
    count(*) AS requests,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT team_id) AS teams
FROM numbered
GROUP BY account_id, session_no
