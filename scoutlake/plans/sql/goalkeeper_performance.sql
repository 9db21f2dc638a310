WITH keepers AS (
    SELECT
        league_id, player_id, team_id, season, player_name, minutes_played, saves, goals_conceded, penalties_saved,
        CASE
            WHEN saves::BIGINT + goals_conceded > 0 THEN saves / (saves::BIGINT + goals_conceded) * 100
        END AS save_percent,
        goals_conceded::BIGINT * 90 / minutes_played AS conceded_per_90
    FROM {{players_cleaned_all_leagues}}
    WHERE position = 'goalkeeper'
)
SELECT
    *,
    (rank() OVER (
        PARTITION BY league_id, season ORDER BY save_percent::DECIMAL(38, 9) DESC NULLS LAST, minutes_played DESC
    ))::INT AS keeper_rank
FROM keepers
WHERE minutes_played >= 900
UNION ALL
SELECT *, NULL FROM keepers WHERE minutes_played < 900
