WITH all_rows AS (
    SELECT 'events' AS source, event_id AS id, false AS landed,
           user_id IS NOT NULL AND received_at IS NOT NULL AS is_valid, NULL AS file_name
    FROM raw_events
    UNION ALL
    SELECT 'events', event_id, true, user_id IS NOT NULL AND received_at IS NOT NULL, file_name
    FROM landing_events
    UNION ALL
    SELECT 'transactions', txn_id, false, amount > 0 AND created_at IS NOT NULL, NULL
    FROM raw_transactions
    UNION ALL
    SELECT 'transactions', txn_id, true, amount > 0 AND created_at IS NOT NULL, file_name
    FROM landing_transactions
),
by_source AS (
    SELECT * FROM (VALUES ('events'), ('transactions')) names (source)
    LEFT JOIN all_rows USING (source)
)
SELECT 'raw_' || source AS table_name, count(id) AS row_count,
       count(id) FILTER (landed) AS landed_rows
FROM by_source GROUP BY source
UNION ALL
SELECT 'stg_' || source, count(DISTINCT id) FILTER (is_valid),
       count(DISTINCT id) FILTER (is_valid AND landed)
FROM by_source GROUP BY source
UNION ALL
SELECT 'dim_users', count(*), 0 FROM raw_users
UNION ALL
SELECT 'quarantine', count(*), count(*) FROM all_rows WHERE id IS NULL
UNION ALL
SELECT 'load_history', count(*), count(*)
FROM (SELECT DISTINCT source, file_name FROM all_rows WHERE landed)
