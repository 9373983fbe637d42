SELECT 'raw_events' AS table_name, event_id AS record_id,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'null_user_id' END,
                 CASE WHEN received_at IS NULL THEN 'null_received_at' END) AS reasons,
       _ingested_at, event_id IN (SELECT event_id FROM staged_events) AS has_valid_version
FROM raw_events WHERE reasons <> ''
UNION ALL
SELECT 'raw_transactions', txn_id,
       concat_ws(',', CASE WHEN amount IS NULL THEN 'null_amount' END,
                 CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
                 CASE WHEN created_at IS NULL THEN 'null_created_at' END),
       _ingested_at, txn_id IN (SELECT txn_id FROM staged_payments)
FROM payment_rows WHERE NOT is_valid
