SELECT column_name, value, count(*) AS row_count,
       column_name <> 'status'
           OR value IN ('pending', 'completed', 'failed', 'cancelled', 'refunded') AS accepted
FROM (
    SELECT 'status' AS column_name, status AS value FROM staged_payments
    UNION ALL SELECT 'amount_tier', amount_tier FROM staged_payments
    UNION ALL SELECT 'user_tier', coalesce(user_tier, 'bronze')
    FROM raw_users LEFT JOIN buyer_tiers USING (user_id)
)
WHERE value IS NOT NULL GROUP BY ALL
