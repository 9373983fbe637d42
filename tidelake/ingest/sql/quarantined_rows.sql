SELECT 'EVENTS_PIPE' AS pipe_name, file_name, file_row, 'null_event_id' AS reason,
       TIMESTAMP '2024-03-01' AS rejected_at
FROM landing_events WHERE event_id IS NULL
UNION ALL
SELECT 'TRANSACTIONS_PIPE', file_name, file_row, 'null_txn_id', TIMESTAMP '2024-03-01'
FROM landing_transactions WHERE txn_id IS NULL
