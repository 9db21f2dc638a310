WITH standing AS (
    FROM (SELECT DISTINCT date_trunc('month', run_ts)::DATE AS month_start FROM raw_players)
    JOIN {{flatten_entries}} ON run_ts < month_start + INTERVAL 1 MONTH
    WHERE league_id = 135 AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_start, player_id, team_id, season ORDER BY run_ts DESC, record_id DESC, entry_no DESC
    ) = 1
)
SELECT
    month_start,
    nationality,
    count(*) AS total_players,
    count(*) FILTER (minutes_played >= 900) AS qualified_players,
    sum(coalesce(goals_total, 0))::BIGINT AS total_goals,
    sum(coalesce(assists_total, 0))::BIGINT AS total_assists,
    sum(minutes_played)::BIGINT AS total_minutes_played
FROM standing
WHERE minutes_played > 0
GROUP BY month_start, nationality
