WITH placed AS (SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, line_text FROM landing_lines),
lines AS (SELECT folder, unnest(string_split_regex(line_text, '[\r\n]')) AS line_text FROM placed),
loaded AS (
    SELECT folder, count(*) AS row_count, count(fault) AS rescued, count(DISTINCT record.player.id) AS players
    FROM {{parsed_lines}}
    GROUP BY folder
),
folders AS (
    SELECT folder, least(row_number() OVER (ORDER BY count(*) DESC, folder), 2) AS taken_by FROM placed GROUP BY folder
)
SELECT
    load_no,
    folders.folder,
    CASE WHEN load_no = taken_by THEN coalesce(row_count, 0) ELSE 0 END AS rows_added,
    coalesce(row_count, 0) AS rows_total,
    coalesce(rescued, 0) AS rescued,
    coalesce(players, 0) AS players
FROM (SELECT *, unnest([1, 2]) AS load_no FROM folders) AS folders
LEFT JOIN loaded ON loaded.folder = folders.folder AND load_no >= taken_by
