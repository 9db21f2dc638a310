WITH shares AS (
    SELECT
        league_id, season, team_id, nationality,
        count(*) AS players,
        sum(minutes_played)::BIGINT AS minutes,
        sum(goals_total::BIGINT + assists_total)::BIGINT AS goal_contributions
    FROM {{players_cleaned_all_leagues}}
    WHERE team_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    minutes / sum(minutes) OVER club * 100 AS minutes_percent,
    CASE
        WHEN sum(goal_contributions) OVER club > 0 THEN goal_contributions / sum(goal_contributions) OVER club * 100
    END AS contributions_percent,
    (rank() OVER (
        PARTITION BY league_id, season, nationality ORDER BY goal_contributions DESC, minutes DESC
    ))::INT AS club_rank
FROM shares
WINDOW club AS (PARTITION BY league_id, season, team_id)
