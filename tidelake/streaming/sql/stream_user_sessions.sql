WITH marked AS (
    SELECT user_id, received_at,
           coalesce(received_at > lag(received_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM staged_events
    WINDOW in_time AS (PARTITION BY user_id ORDER BY received_at)
)
SELECT user_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS event_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY received_at) AS visit
    FROM marked)
GROUP BY user_id, visit
