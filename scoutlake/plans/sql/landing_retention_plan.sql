WITH inventory AS (
    SELECT
        file_path,
        regexp_extract(
            file_path, '(?:^|/)team_(\d+)_page_(\d+)_(\d{8}_\d{6})\.json$', ['team', 'page', 'stamp']
        ) AS parts,
        count(*) AS lines,
        sum(strlen(line_text) + 1)::BIGINT AS bytes,
        max(landed_at) AS landed_at
    FROM landing_lines
    GROUP BY file_path
)
SELECT
    file_path,
    CASE WHEN contains(file_path, '/') THEN regexp_replace(file_path, '/[^/]*$', '') END AS folder,
    TRY_CAST(parts.team AS BIGINT) AS team_id,
    TRY_CAST(parts.page AS INT) AS page,
    try_strptime(parts.stamp, '%Y%m%d_%H%M%S') AS run_stamp,
    lines,
    bytes,
    CASE
        WHEN landed_at >= TIMESTAMP '2025-04-22' THEN 'pending'
        WHEN run_stamp < TIMESTAMP '2025-04-15' THEN 'remove'
        ELSE 'keep'
    END AS action
FROM inventory
