WITH members AS (
    SELECT *, (league_id, season, nationality) AS cohort
    FROM {{players_cleaned_all_leagues}}
    WHERE minutes_played >= 900 AND nationality IS NOT NULL
)
SELECT league_id, player_id, team_id, season, nationality, position, composite_score, performance_rank, cohort_size
FROM {{ranked_cohorts}}
