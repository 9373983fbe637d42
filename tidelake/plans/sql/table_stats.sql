SELECT 'raw' AS table_schema, 'events' AS table_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'raw', 'transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'raw', 'users', count(*) FROM raw_users
UNION ALL SELECT 'staging', 'stg_events', count(*) FROM staged_events
UNION ALL SELECT 'staging', 'stg_transactions', count(*) FROM staged_payments
UNION ALL SELECT 'marts', 'dim_users', count(*) FROM raw_users
UNION ALL SELECT 'marts', 'fct_daily_revenue', count(DISTINCT (txn_date, currency)) FROM sales
