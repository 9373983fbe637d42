WITH limits (table_name, column_name, max_length) AS (
    VALUES ('raw_events', 'event_id', 64), ('raw_events', 'user_id', 32),
           ('raw_events', 'event_type', 64), ('raw_events', 'session_id', 64),
           ('raw_events', '_source_file', 512),
           ('raw_transactions', 'txn_id', 64), ('raw_transactions', 'user_id', 32),
           ('raw_transactions', 'currency', 3), ('raw_transactions', 'status', 32),
           ('raw_transactions', 'type', 32),
           ('raw_users', 'user_id', 32), ('raw_users', 'email', 256)
),
cells (table_name, column_name, text) AS (
    SELECT 'raw_events', name, value
    FROM (UNPIVOT raw_events ON event_id, user_id, event_type, session_id, _source_file)
    UNION ALL SELECT 'raw_transactions', name, value
    FROM (UNPIVOT raw_transactions ON txn_id, user_id, currency, status, type)
    UNION ALL SELECT 'raw_users', name, value FROM (UNPIVOT raw_users ON user_id, email)
)
SELECT table_name, column_name, max_length, max(length(text))::INT AS longest,
       count(*) FILTER (length(text) > max_length) AS failing_rows, failing_rows = 0 AS passed
FROM limits LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3
