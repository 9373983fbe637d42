WITH browsing AS (
    SELECT user_id, count(*) AS n, count(DISTINCT session_id) AS sessions,
           count(DISTINCT event_date) AS dates, max(received_at) AS last_event_at
    FROM staged_events GROUP BY ALL
),
buying AS (SELECT user_id, count(*) AS orders, max(created_at) AS last_sale_at
    FROM sales GROUP BY ALL),
favourites AS (
    SELECT DISTINCT ON (user_id) user_id, event_type AS top_event_type
    FROM staged_events WHERE event_type IS NOT NULL
    GROUP BY 1, 2 ORDER BY count(*) DESC, event_type
)
SELECT DISTINCT user_id, coalesce(n, 0) AS event_count, coalesce(sessions, 0) AS session_count,
       coalesce(dates, 0) AS active_days, coalesce(orders, 0) AS sale_count,
       last_event_at, last_sale_at, top_event_type
FROM raw_users
LEFT JOIN browsing USING (user_id) LEFT JOIN buying USING (user_id) LEFT JOIN favourites
    USING (user_id)
