WITH members AS (SELECT *, 0 AS cohort FROM {{players_cleaned_all_leagues}} WHERE minutes_played >= 900)
SELECT
    league_id, player_id, team_id, season, player_name, nationality, position, composite_score,
    performance_rank::BIGINT AS performance_rank
FROM {{ranked_cohorts}}
