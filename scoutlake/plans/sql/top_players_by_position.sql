WITH members AS (
    SELECT *, (league_id, season) AS cohort FROM {{players_cleaned_all_leagues}} WHERE minutes_played >= 900
)
SELECT
    league_id, player_id, team_id, season, position, player_name, nationality, composite_score,
    (rank() OVER (PARTITION BY league_id, season, position ORDER BY performance_rank))::INT AS position_rank
FROM {{ranked_cohorts}}
WHERE position IN ('attacker', 'midfielder', 'defender', 'goalkeeper')
QUALIFY position_rank <= 10
