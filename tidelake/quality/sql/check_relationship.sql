SELECT table_name, user_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'stg_events' AS table_name, user_id, received_at AS seen FROM staged_events
    UNION ALL SELECT 'stg_transactions', user_id, created_at FROM staged_payments
) ANTI JOIN raw_users USING (user_id)
WHERE user_id IS NOT NULL GROUP BY ALL
