SELECT txn_id, lag(txn_id) OVER in_order AS previous_txn_id, user_id, currency, amount, created_at,
       date_diff('microsecond', lag(created_at) OVER in_order, created_at) / 1e6 AS gap_seconds
FROM current_payments
WHERE is_completed AND user_id IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id, currency, amount ORDER BY created_at, txn_id)
QUALIFY gap_seconds <= 60
