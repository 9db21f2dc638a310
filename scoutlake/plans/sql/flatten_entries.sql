WITH records AS (FROM raw_players)
FROM {{cleaned_entries}}
