WITH calendar AS (
    SELECT unnest(generate_series(min(event_date) + 28,
           max(event_date), INTERVAL 1 DAY))::DATE AS judged
    FROM staged_events
)
SELECT judged AS event_date, event_type, count(*) FILTER (e.event_date = judged) AS event_count,
       count(*) FILTER (e.event_date < judged) / 4 AS expected_count,
       CASE WHEN event_count < expected_count / 2 THEN 'low'
            WHEN event_count > expected_count * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM calendar JOIN staged_events e ON judged - e.event_date IN (0, 7, 14, 21, 28)
GROUP BY 1, 2
