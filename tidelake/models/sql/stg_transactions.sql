SELECT txn_id, user_id, amount, currency, status, txn_type, created_at, updated_at, txn_date,
       is_completed, amount_tier, _ingested_at
FROM staged_payments
