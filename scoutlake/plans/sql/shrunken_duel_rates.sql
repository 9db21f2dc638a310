WITH lines AS (
    SELECT *, sum(duels_won) OVER peers / sum(duels_total) OVER peers AS m
    FROM {{players_cleaned_all_leagues}}
    WHERE duels_total > 0 AND duels_won BETWEEN 0 AND duels_total
    WINDOW peers AS (PARTITION BY position)
),
spread AS (
    SELECT
        *,
        (sum(duels_total * (duels_won / duels_total - m) ^ 2) OVER peers - m * (1 - m) * count(*) OVER peers)
            / sum(duels_total) OVER peers AS v
    FROM lines
    WINDOW peers AS (PARTITION BY position)
)
SELECT
    league_id, player_id, team_id, season, position, duel_win_rate,
    100 * m AS prior_rate,
    CASE WHEN v > 0 THEN least(greatest(m * (1 - m) / v - 1, 1), 1000) ELSE 1000 END AS prior_duels,
    100 * (duels_won + prior_duels * m) / (duels_total + prior_duels) AS shrunken_rate
FROM spread
