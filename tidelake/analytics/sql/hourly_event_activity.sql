SELECT event_date, event_hour, event_type, count(*) AS event_count,
       count(DISTINCT event_id) AS unique_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM staged_events GROUP BY ALL
