SELECT session_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       first(page ORDER BY received_at, event_id, page) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY received_at, event_id, page) FILTER (page IS NOT NULL) AS exit_page,
       count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM described_events WHERE session_id IS NOT NULL
GROUP BY ALL
