WITH spending AS (
    SELECT user_id, count(*) AS orders, sum(amount) AS spent,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM sales GROUP BY ALL
)
SELECT user_id, email, created_at AS signup_date, orders AS total_transactions,
       round(spent, 2) AS lifetime_value,
       first_at AS first_transaction_at, last_at AS last_transaction_at,
       (last_at::DATE - first_at::DATE)::INT AS tenure_days,
       (((spent * 10000)::HUGEINT + 50 * orders) // (100 * orders) * 0.01)::DECIMAL(38, 2)
           AS avg_order_value,
       coalesce(user_tier, 'bronze') AS user_tier,
       (DATE '2024-03-01' - last_at::DATE)::INT AS days_since_last_txn,
       TIMESTAMP '2024-03-01' AS _updated_at
FROM raw_users LEFT JOIN spending USING (user_id) LEFT JOIN buyer_tiers USING (user_id)
