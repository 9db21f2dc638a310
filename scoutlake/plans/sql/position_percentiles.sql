SELECT
    league_id, player_id, team_id, season, position,
    count(*) OVER (PARTITION BY league_id, season, position) AS peers,
    CASE WHEN rating IS NOT NULL THEN 100 * cume_dist() OVER (
        PARTITION BY league_id, season, position, rating IS NULL ORDER BY rating::DECIMAL(38, 9)
    ) END AS rating_percentile,
    100 * cume_dist() OVER (
        PARTITION BY league_id, season, position ORDER BY goals_total::BIGINT + assists_total
    ) AS contributions_percentile,
    CASE WHEN pass_accuracy_percent IS NOT NULL THEN 100 * cume_dist() OVER (
        PARTITION BY league_id, season, position, pass_accuracy_percent IS NULL ORDER BY pass_accuracy_percent
    ) END AS pass_accuracy_percentile,
    CASE WHEN duel_win_rate IS NOT NULL THEN 100 * cume_dist() OVER (
        PARTITION BY league_id, season, position, duel_win_rate IS NULL ORDER BY duel_win_rate::DECIMAL(38, 9)
    ) END AS duel_win_percentile
FROM {{players_cleaned_all_leagues}}
WHERE minutes_played >= 900
