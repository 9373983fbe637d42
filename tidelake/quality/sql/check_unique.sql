SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stg_events' AS table_name, event_id AS key_value FROM staged_events
    UNION ALL SELECT 'stg_transactions', txn_id FROM staged_payments
    UNION ALL SELECT 'dim_users', user_id FROM raw_users
)
GROUP BY ALL HAVING count(*) > 1
