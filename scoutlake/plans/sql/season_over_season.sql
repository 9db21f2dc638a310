WITH seasons AS (
    SELECT
        player_id, season,
        sum(minutes_played)::BIGINT AS minutes,
        sum(goals_total::BIGINT + assists_total)::BIGINT AS goal_contributions
    FROM {{players_cleaned_all_leagues}}
    WHERE season IS NOT NULL
    GROUP BY ALL
),
streaks AS (
    SELECT *, season - row_number() OVER (PARTITION BY player_id, minutes >= 900 ORDER BY season) AS streak
    FROM seasons
)
SELECT
    s.player_id, s.season, s.minutes, s.goal_contributions,
    s.minutes - p.minutes AS minutes_change,
    s.goal_contributions - p.goal_contributions AS contributions_change,
    (sum(s.minutes) OVER (PARTITION BY s.player_id ORDER BY s.season))::BIGINT AS career_minutes,
    count(*) FILTER (s.minutes >= 900) OVER (
        PARTITION BY s.player_id, s.minutes >= 900, s.streak ORDER BY s.season
    ) AS qualified_streak
FROM streaks AS s LEFT JOIN seasons AS p ON p.player_id = s.player_id AND p.season = s.season::BIGINT - 1
