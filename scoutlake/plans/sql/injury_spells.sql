WITH flags AS (
    SELECT player_id, run_ts, arg_max(injured, record_id) AS hurt
    FROM {{cleaned_players}}
    WHERE injured IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, min(run_ts) FILTER (NOT hurt) OVER (PARTITION BY player_id ORDER BY run_ts DESC) AS recovered_at
    FROM flags
)
SELECT player_id, min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS observations, recovered_at
FROM followed
WHERE hurt
GROUP BY player_id, recovered_at
