WITH starts AS (
    SELECT session_id, min(event_date) AS session_date,
           min(received_at) FILTER (event_type = 'page_view') AS viewed_at
    FROM staged_events WHERE session_id IS NOT NULL GROUP BY ALL
),
carts AS (
    SELECT s.*, min(received_at) FILTER (event_type = 'add_to_cart' AND received_at > viewed_at)
               AS carted_at
    FROM starts s JOIN staged_events USING (session_id) GROUP BY ALL
),
checkouts AS (
    SELECT s.*, min(received_at) FILTER (event_type = 'checkout' AND received_at > carted_at)
               AS checked_at
    FROM carts s JOIN staged_events USING (session_id) GROUP BY ALL
),
purchases AS (
    SELECT s.*, min(received_at) FILTER (event_type = 'purchase' AND received_at > checked_at)
               AS bought_at
    FROM checkouts s JOIN staged_events USING (session_id) GROUP BY ALL
)
SELECT session_date, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(checked_at) AS checked_out, count(bought_at) AS purchased,
       purchased / nullif(viewed, 0) AS conversion_rate
FROM purchases GROUP BY 1
