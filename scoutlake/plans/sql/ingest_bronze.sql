WITH lines AS {{landed_lines}}
FROM {{loaded_lines}}
