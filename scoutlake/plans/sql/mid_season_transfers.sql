SELECT
    player_id,
    season,
    list(team_id ORDER BY team_id) AS team_ids,
    sum(played)::BIGINT AS minutes,
    first(team_id ORDER BY played DESC, team_id) AS main_team_id,
    max(played) / sum(played) * 100 AS main_team_percent
FROM {{club_minutes}}
GROUP BY player_id, season
HAVING count(*) > 1
