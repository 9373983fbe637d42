SELECT table_name, column_name, total_rows, total_rows - filled AS failing_rows,
       total_rows = filled AS passed
FROM (
    SELECT 'landing_events', 'event_id', count(*), count(event_id) FROM landing_events
    UNION ALL SELECT 'landing_transactions', 'txn_id', count(*), count(txn_id)
        FROM landing_transactions
    UNION ALL SELECT 'raw_events', 'event_id', count(*), count(event_id) FROM raw_events
    UNION ALL SELECT 'raw_events', 'user_id', count(*), count(user_id) FROM raw_events
    UNION ALL SELECT 'raw_events', 'received_at', count(*), count(received_at) FROM raw_events
    UNION ALL SELECT 'raw_transactions', 'txn_id', count(*), count(txn_id) FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'amount', count(*), count(amount) FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'created_at', count(*), count(created_at)
        FROM raw_transactions
    UNION ALL SELECT 'raw_users', 'user_id', count(*), count(user_id) FROM raw_users
) counts (table_name, column_name, total_rows, filled)
