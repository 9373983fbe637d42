SELECT page, count(*) AS views, count(DISTINCT user_id) AS unique_users,
       count(duration_ms) AS timed_views, avg(duration_ms::DOUBLE) AS avg_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.5) AS median_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms
FROM described_events WHERE event_type = 'page_view' AND page IS NOT NULL
GROUP BY ALL
