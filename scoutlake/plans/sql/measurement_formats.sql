SELECT
    field,
    regexp_replace(raw_text, '[0-9]+', '9', 'g') AS shape,
    count(*) AS records,
    count(DISTINCT player_id) AS players,
    min(TRY_CAST(regexp_extract(raw_text, '[0-9]+') AS INT)) AS min_value,
    max(TRY_CAST(regexp_extract(raw_text, '[0-9]+') AS INT)) AS max_value
FROM (
    SELECT
        player.id AS player_id,
        unnest(['height', 'weight']) AS field,
        unnest([player.height, player.weight]) AS raw_text
    FROM raw_players
)
GROUP BY field, shape
