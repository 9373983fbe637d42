WITH loads AS (
    SELECT user_id, _ingested_at FROM raw_events
    UNION ALL SELECT user_id, _ingested_at FROM raw_transactions
    UNION ALL SELECT user_id, _ingested_at FROM raw_users
),
dormant AS (
    SELECT user_id FROM raw_users
    EXCEPT SELECT user_id FROM loads WHERE _ingested_at >= TIMESTAMP '2024-01-01'
),
held AS (
    SELECT 'raw_transactions' AS table_name, user_id, amount FROM raw_transactions
    UNION ALL SELECT 'stg_transactions', user_id, amount FROM staged_payments
    UNION ALL SELECT 'raw_events', user_id, NULL FROM raw_events
    UNION ALL SELECT 'stg_events', user_id, NULL FROM staged_events
    UNION ALL SELECT 'raw_users', user_id, NULL FROM raw_users
    UNION ALL SELECT 'dim_users', user_id, NULL FROM raw_users
),
marked AS (
    SELECT held.*, dormant.user_id IS NOT NULL AS is_erased
    FROM held LEFT JOIN dormant ON held.user_id = dormant.user_id
),
kinds (table_name, keeps_rows) AS (
    VALUES ('raw_events', false), ('raw_transactions', true), ('raw_users', false),
           ('stg_events', false), ('stg_transactions', true), ('dim_users', false)
)
SELECT table_name, count(is_erased) AS rows_before,
       count(*) FILTER (is_erased AND NOT keeps_rows) AS rows_deleted,
       count(*) FILTER (is_erased AND keeps_rows) AS rows_anonymised,
       rows_before - rows_deleted AS rows_after,
       count(DISTINCT user_id) FILTER (NOT is_erased) AS users_after,
       CASE WHEN keeps_rows THEN coalesce(sum(amount), 0) END::DECIMAL(38, 4) AS amount_after
FROM kinds LEFT JOIN marked USING (table_name)
GROUP BY table_name, keeps_rows
