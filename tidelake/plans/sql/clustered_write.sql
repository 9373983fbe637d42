SELECT received_at::DATE AS event_date, event_type, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM raw_events GROUP BY ALL
