WITH runs AS (SELECT run_id, arg_min(account_id, request_id) AS account_id FROM player_pages GROUP BY run_id),
numbered AS (
    SELECT
        *,
        2 * dense_rank() OVER (PARTITION BY account_id ORDER BY run_id)
            + sum(requests) OVER (PARTITION BY account_id ORDER BY run_id, team_id) AS total,
        CASE WHEN requests > 0 THEN total END AS sent
    FROM {{extract_player_pages}} JOIN runs USING (run_id)
)
SELECT
    run_id, team_id, account_id, outcome, pages_read, requests, records,
    ceil((sent - requests + 1) / 100)::INT AS first_day,
    ceil(sent / 100)::INT AS last_day,
    (last_day * 100 - sent)::INT AS quota_left
FROM numbered
