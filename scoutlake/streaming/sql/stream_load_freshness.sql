SELECT
    loaded_at::DATE AS load_date,
    count(*) AS records,
    count(*) FILTER (delay > 86400) AS late_records,
    count(_rescued_data) AS rescued_records,
    max(delay) AS max_delay_seconds,
    max(run_ts) AS newest_run_ts
FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(run_ts)) / 1000000)::BIGINT AS delay FROM raw_players)
GROUP BY load_date
