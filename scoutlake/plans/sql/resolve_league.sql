WITH lookups AS (
    SELECT *, CASE WHEN json_valid(body) THEN body -> '$.response[0].league.id' END AS id FROM league_responses
)
SELECT DISTINCT
    run_id, league_name, country, season,
    CASE WHEN json_type(id) LIKE '%BIGINT' THEN TRY_CAST(id AS BIGINT) END AS league_id
FROM lookups
