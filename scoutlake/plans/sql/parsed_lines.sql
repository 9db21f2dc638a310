-- The enclosing query's table `lines` without blank ones, with each line's `fault` and typed `record`.
-- A plain value of the wrong type is replaced by null in the text, as DuckDB would otherwise convert it.
WITH objects AS (
    SELECT
        *,
        CASE
            WHEN NOT json_valid(line_text) THEN NULL
            WHEN json_type(line_text) = 'OBJECT' THEN json(line_text)::VARCHAR
        END AS compact,
        regexp_replace(compact, '("penalty":\{[^{}]*)"won":', '\1"won_as_text":', 'g') AS original
    FROM lines
    WHERE regexp_matches(line_text, '\S')
),
repaired AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(
                original,
                '"(id|age|season|appearences|lineups|minutes|number|in|out|total|on|saves|conceded|assists|key|'
                || 'accuracy|interceptions|blocks|won|attempts|success|committed|drawn|yellow|red|saved|missed|'
                || 'scored)":("[^"]*"|true|false|-?\d+[.eE][-+\deE]+|-?\d{20,})',
                '"\1":null',
                'g'
            ),
            '"(injured|player|statistics)":("[^"]*"|-?\d[-+.\deE]*)', '"\1":null', 'g'
        ) AS fitted
    FROM objects
)
SELECT
    * EXCLUDE (compact, original, fitted),
    CASE WHEN original IS NULL THEN 'malformed' WHEN fitted <> original THEN 'wrong_type' END AS fault,
    json_transform(fitted, '{
        "player": {
            "id": "BIGINT", "name": "VARCHAR", "firstname": "VARCHAR", "lastname": "VARCHAR", "age": "BIGINT",
            "nationality": "VARCHAR", "height": "VARCHAR", "weight": "VARCHAR"
        },
        "statistics": [{
            "team": {"id": "BIGINT", "name": "VARCHAR"},
            "league": {"id": "BIGINT", "name": "VARCHAR", "season": "BIGINT"},
            "games": {
                "appearences": "BIGINT", "lineups": "BIGINT", "minutes": "BIGINT",
                "position": "VARCHAR", "rating": "VARCHAR"
            },
            "substitutes": {"in": "BIGINT", "out": "BIGINT"},
            "shots": {"total": "BIGINT", "on": "BIGINT"},
            "goals": {"total": "BIGINT", "saves": "BIGINT", "conceded": "BIGINT", "assists": "BIGINT"},
            "passes": {"total": "BIGINT", "key": "BIGINT", "accuracy": "BIGINT"},
            "tackles": {"total": "BIGINT", "interceptions": "BIGINT", "blocks": "BIGINT"},
            "duels": {"total": "BIGINT", "won": "BIGINT"},
            "dribbles": {"attempts": "BIGINT", "success": "BIGINT"},
            "fouls": {"committed": "BIGINT", "drawn": "BIGINT"},
            "cards": {"yellow": "BIGINT", "red": "BIGINT"},
            "penalty": {"saved": "BIGINT", "missed": "BIGINT", "scored": "BIGINT"}
        }]
    }') AS record
FROM repaired
