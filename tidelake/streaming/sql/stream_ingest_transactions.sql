SELECT txn_id, user_id, amount, currency, status, type, metadata.method, metadata.channel,
       metadata.attempt, created_at, updated_at
FROM landing_transactions WHERE txn_id IS NOT NULL
