SELECT DISTINCT run_id, TRY_CAST(id AS BIGINT) AS team_id
FROM (
    SELECT run_id, unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.response[*].team.id') END) AS id
    FROM team_responses
)
WHERE json_type(id) LIKE '%BIGINT' AND team_id IS NOT NULL
