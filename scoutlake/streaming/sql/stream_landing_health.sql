WITH lines AS {{landed_lines}}
SELECT
    run_ts,
    count(*) AS lines,
    count(*) FILTER (fault = 'malformed') AS malformed,
    count(*) FILTER (fault = 'wrong_type') AS wrong_type
FROM {{parsed_lines}}
GROUP BY run_ts
