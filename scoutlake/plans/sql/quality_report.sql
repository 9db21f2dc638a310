WITH checked AS (FROM {{candidate_lines}} WHERE league_id = 135)
SELECT rule, action, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
FROM {{silver_rules}} LEFT JOIN {{rule_results}} USING (rule_no)
GROUP BY rule, action
