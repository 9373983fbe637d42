SELECT table_name, _ingested_at::DATE AS ingest_date, count(*) AS row_count,
       count(*) FILTER (lag > 900) AS over_15_minutes, count(*) FILTER (lag > 86400) AS over_1_day,
       count(*) FILTER (lag < 0) AS negative_rows, quantile_cont(lag, 0.5) AS median_lag,
       quantile_cont(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (
    SELECT 'raw_events' AS table_name, _ingested_at,
           date_diff('microsecond', received_at, _ingested_at) / 1e6 AS lag
    FROM raw_events
    UNION ALL
    SELECT 'raw_transactions', _ingested_at,
           date_diff('microsecond', updated_at, _ingested_at) / 1e6
    FROM raw_transactions
)
WHERE lag IS NOT NULL GROUP BY ALL
