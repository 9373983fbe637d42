SELECT table_name, newest AS last_ingested_at,
       date_diff('microsecond', newest, TIMESTAMP '2024-03-01') / 1e6 AS age_seconds,
       coalesce(age_seconds <= 1800, false) AS is_fresh, unstamped AS unstamped_rows
FROM (
    SELECT 'raw_events', max(_ingested_at), count(*) - count(_ingested_at) FROM raw_events
    UNION ALL
    SELECT 'raw_transactions', max(_ingested_at), count(*) - count(_ingested_at)
        FROM raw_transactions
    UNION ALL
    SELECT 'raw_users', max(_ingested_at), count(*) - count(_ingested_at) FROM raw_users
) sources (table_name, newest, unstamped)
