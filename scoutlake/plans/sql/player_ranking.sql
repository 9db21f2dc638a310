WITH ranking AS {{standard_ranking}}
FROM {{shown_ranking}}
