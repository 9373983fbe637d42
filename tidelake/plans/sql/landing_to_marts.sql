WITH raw_after AS (
    SELECT * EXCLUDE (metadata) FROM raw_transactions
    UNION ALL BY NAME
    SELECT * EXCLUDE (metadata), TIMESTAMP '2024-03-01' AS _ingested_at
    FROM landing_transactions
    WHERE txn_id IS NOT NULL AND file_name NOT IN (
        SELECT file_name FROM load_log WHERE pipe_name = 'TRANSACTIONS_PIPE' AND status = 'LOADED')
),
staged AS (
    SELECT DISTINCT ON (txn_id) * FROM raw_after
    WHERE amount > 0 AND created_at IS NOT NULL
    ORDER BY _ingested_at DESC, updated_at DESC, amount DESC, created_at DESC, status DESC,
             currency DESC, user_id DESC, type DESC
),
days AS (
    SELECT created_at::DATE AS txn_date, upper(coalesce(currency, 'USD')) AS currency,
           count(*) AS txn_count, count(DISTINCT user_id) AS unique_customers,
           sum(amount) AS gross_revenue
    FROM staged WHERE status = 'completed' GROUP BY 1, 2
)
SELECT *, sum(gross_revenue) OVER (PARTITION BY currency ORDER BY txn_date) AS cumulative_revenue
FROM days
