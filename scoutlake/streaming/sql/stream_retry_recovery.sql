WITH classed AS {{classed_answers}}
SELECT f.request_id, f.run_id, f.team_id, f.page, r.request_id AS recovered_by, r.requested_at AS recovered_at
FROM (FROM classed WHERE page_class IN ('transient', 'broken')) AS f
LEFT JOIN (FROM classed WHERE page_class IN ('data', 'empty')) AS r
    ON r.run_id = f.run_id AND r.team_id = f.team_id AND r.page = f.page
    AND r.requested_at > f.requested_at AND r.requested_at <= f.requested_at + INTERVAL 5 MINUTES
QUALIFY row_number() OVER (PARTITION BY f.request_id ORDER BY r.requested_at, r.request_id) = 1
