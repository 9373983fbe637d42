WITH current_sales AS (SELECT * FROM current_payments WHERE is_completed)
SELECT 'stg_events' AS model, count(DISTINCT event_id) AS row_count,
       NULL::DECIMAL(38, 4) AS amount_total, 0 AS failed_tests
FROM staged_events
UNION ALL
SELECT 'stg_transactions', count(*), coalesce(sum(amount), 0), 0 FROM current_payments
UNION ALL
SELECT 'fct_daily_revenue', count(DISTINCT (txn_date, currency)), coalesce(sum(amount), 0), 0
FROM current_sales
UNION ALL
SELECT 'dim_users', count(*), coalesce(sum(spent), 0)::DECIMAL(38, 4), 0
FROM raw_users
LEFT JOIN (SELECT user_id, round(sum(amount), 2) AS spent
    FROM current_sales GROUP BY ALL) USING (user_id)
