-- The flat, cleaned entries of the enclosing query's table `records`.
WITH elements AS (
    SELECT record_id, run_ts, player AS p, unnest(statistics) AS e, generate_subscripts(statistics, 1) AS entry_no
    FROM records
)
SELECT
    record_id,
    entry_no::INT AS entry_no,
    run_ts,
    p.id AS player_id,
    trim(p.name, ' ') AS player_name,
    trim(p.firstname, ' ') AS first_name,
    trim(p.lastname, ' ') AS last_name,
    TRY_CAST(p.age AS INT) AS age,
    TRY_CAST(regexp_extract(p.height, '[0-9]+') AS INT) AS height_cm,
    TRY_CAST(regexp_extract(p.weight, '[0-9]+') AS INT) AS weight_kg,
    lower(trim(p.nationality, ' ')) AS nationality,
    e.team.id AS team_id,
    lower(trim(e.team.name, ' ')) AS team_name,
    e.league.id AS league_id,
    lower(trim(e.league.name, ' ')) AS league_name,
    TRY_CAST(e.league.season AS INT) AS season,
    TRY_CAST(e.games.appearences AS INT) AS appearances,
    TRY_CAST(e.games.lineups AS INT) AS lineups,
    TRY_CAST(e.games.minutes AS INT) AS minutes_played,
    TRY_CAST(e.substitutes."in" AS INT) AS sub_in,
    TRY_CAST(e.substitutes."out" AS INT) AS sub_out,
    lower(trim(e.games.position, ' ')) AS position,
    CASE WHEN isfinite(TRY_CAST(e.games.rating AS DOUBLE)) THEN TRY_CAST(e.games.rating AS DOUBLE) END AS rating,
    TRY_CAST(e.goals.total AS INT) AS goals_total,
    TRY_CAST(e.goals.assists AS INT) AS assists_total,
    TRY_CAST(e.shots.total AS INT) AS shots_total,
    TRY_CAST(e.shots."on" AS INT) AS shots_on_target,
    TRY_CAST(e.penalty.scored AS INT) AS penalties_scored,
    TRY_CAST(e.penalty.missed AS INT) AS penalties_missed,
    TRY_CAST(e.passes.total AS INT) AS passes_total,
    TRY_CAST(e.passes.key AS INT) AS key_passes,
    TRY_CAST(e.passes.accuracy AS INT) AS pass_accuracy_percent,
    TRY_CAST(e.dribbles.attempts AS INT) AS dribble_attempts,
    TRY_CAST(e.dribbles.success AS INT) AS dribbles_successful,
    TRY_CAST(e.duels.total AS INT) AS duels_total,
    TRY_CAST(e.duels.won AS INT) AS duels_won,
    TRY_CAST(e.tackles.total AS INT) AS tackles_total,
    TRY_CAST(e.tackles.interceptions AS INT) AS interceptions,
    TRY_CAST(e.tackles.blocks AS INT) AS blocks,
    TRY_CAST(e.fouls.committed AS INT) AS fouls_committed,
    TRY_CAST(e.fouls.drawn AS INT) AS fouls_drawn,
    TRY_CAST(e.cards.yellow AS INT) AS yellow_cards,
    TRY_CAST(e.cards.red AS INT) AS red_cards,
    TRY_CAST(e.goals.conceded AS INT) AS goals_conceded,
    TRY_CAST(e.goals.saves AS INT) AS saves,
    TRY_CAST(e.penalty.saved AS INT) AS penalties_saved
FROM elements
WHERE e IS NOT NULL
