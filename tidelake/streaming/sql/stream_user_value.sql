SELECT user_id, orders AS total_transactions, round(spent, 2) AS lifetime_value,
       last_transaction_at, user_tier
FROM (
    SELECT user_id, count(*) AS orders, sum(amount) AS spent, max(created_at) AS last_transaction_at
    FROM current_payments WHERE is_completed AND user_id IS NOT NULL GROUP BY ALL
)
JOIN user_tiers ON spent >= from_value AND spent < below_value
