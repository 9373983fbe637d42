SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, event_type,
       count(DISTINCT event_id) AS event_count
FROM staged_events GROUP BY ALL
