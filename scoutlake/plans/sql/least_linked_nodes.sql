-- Each node of the enclosing query's table `ties` with the least node that shared values of `via` lead to.
WITH RECURSIVE links AS (SELECT DISTINCT a.node AS here, b.node AS there FROM ties AS a JOIN ties AS b USING (via)),
reached AS (
    SELECT DISTINCT node, node AS origin FROM ties
    UNION
    SELECT there, origin FROM reached JOIN links ON here = node WHERE origin < there
)
SELECT node, min(origin) AS component FROM reached GROUP BY node
