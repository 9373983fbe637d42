WITH stored AS (SELECT max(_ingested_at) AS mark FROM old_payments)
SELECT txn_id, user_id, amount, currency, status, txn_type, created_at, updated_at, txn_date,
       is_completed, amount_tier, _ingested_at,
       CASE WHEN txn_id NOT IN (SELECT txn_id FROM old_payments) THEN 'inserted'
            WHEN (SELECT mark IS NULL OR _ingested_at > mark FROM stored) THEN 'updated'
            ELSE 'kept' END AS action
FROM current_payments
