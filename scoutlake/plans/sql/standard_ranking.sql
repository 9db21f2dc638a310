-- The default cohort's ranking with all its columns, unrounded.
WITH members AS (SELECT *, 0 AS cohort FROM {{player_performance}} WHERE minutes_played >= 900)
FROM {{ranked_cohorts}}
