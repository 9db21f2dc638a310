WITH latest AS {{flatten_entries}},
checked AS {{enriched_lines}}
SELECT run_ts, rule, action, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
FROM {{silver_rules}} JOIN {{rule_results}} USING (rule_no)
GROUP BY ALL
