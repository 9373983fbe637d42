SELECT DISTINCT ON (event_id, e.user_id, received_at)
       event_id, e.user_id, received_at, txn_id, created_at AS paid_at
FROM staged_events e
LEFT JOIN sales s
  ON s.user_id = e.user_id AND created_at BETWEEN received_at AND received_at + INTERVAL 15 MINUTE
WHERE event_type = 'purchase'
ORDER BY created_at, txn_id
