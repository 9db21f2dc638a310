-- Every object, array and plain value in the landed JSON objects, with its path and JSON type.
WITH objects AS (
    SELECT run_ts, (file_path, line_no) AS line, CASE WHEN json_valid(line_text) THEN line_text END AS content
    FROM landing_lines
)
SELECT run_ts, line, replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path, type AS kind
FROM objects, json_tree(content)
WHERE json_type(content) = 'OBJECT' AND fullkey <> '$'
