-- The cleaned player of every record that has a player id.
SELECT
    record_id,
    run_ts,
    player.id AS player_id,
    trim(player.name, ' ') AS player_name,
    trim(player.firstname, ' ') AS first_name,
    trim(player.lastname, ' ') AS last_name,
    lower(trim(player.nationality, ' ')) AS nationality,
    TRY_CAST(regexp_extract(player.height, '[0-9]+') AS INT) AS height_cm,
    TRY_CAST(regexp_extract(player.weight, '[0-9]+') AS INT) AS weight_kg,
    player.injured AS injured,
    player.photo AS photo
FROM raw_players
WHERE player.id IS NOT NULL
