-- The pages that reading each team's roster asks for, one after another, with the answer that settles each.
WITH RECURSIVE classed AS {{classed_answers}},
settled AS (
    FROM classed
    WHERE page_class IN ('data', 'empty', 'hard_limit')
    QUALIFY row_number() OVER (PARTITION BY run_id, team_id, page ORDER BY request_id) = 1
),
asked AS (
    SELECT t.run_id, t.team_id, 1 AS page, CASE WHEN s.paging_total > 0 THEN s.paging_total ELSE 1 END AS expected
    FROM (SELECT DISTINCT run_id, team_id FROM classed) AS t
    LEFT JOIN (FROM settled WHERE page = 1 AND page_class <> 'hard_limit') AS s USING (run_id, team_id)
    UNION ALL
    SELECT run_id, team_id, page + 1, expected
    FROM asked JOIN settled USING (run_id, team_id, page)
    WHERE page < expected AND page_class <> 'hard_limit'
)
SELECT
    a.*, s.page_class, s.records, s.run_ts, s.season, s.answer,
    (
        SELECT count(*)
        FROM classed AS c
        WHERE (c.run_id, c.team_id, c.page) = (a.run_id, a.team_id, a.page)
            AND c.request_id <= coalesce(s.request_id, c.request_id)
    ) AS requests
FROM asked AS a LEFT JOIN settled AS s USING (run_id, team_id, page)
