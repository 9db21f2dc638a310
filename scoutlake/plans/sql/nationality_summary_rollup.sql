SELECT
    ['all', 'league', 'season', 'nationality'][4 - grouping(league_id) - grouping(season) - grouping(nationality)]
        AS grain,
    league_id,
    season,
    nationality,
    count(*) AS total_players,
    count(DISTINCT player_id) AS distinct_players,
    sum(goals_total)::BIGINT AS total_goals,
    sum(assists_total)::BIGINT AS total_assists,
    sum(minutes_played)::BIGINT AS total_minutes_played,
    avg(rating) AS avg_player_rating,
    avg(duel_win_rate) AS avg_duel_win_rate
FROM {{players_cleaned_all_leagues}}
GROUP BY ROLLUP (league_id, season, nationality)
HAVING count(*) > 0
