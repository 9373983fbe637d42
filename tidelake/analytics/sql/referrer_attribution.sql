SELECT referrer, currency, count(*) AS txn_count, count(DISTINCT user_id) AS unique_customers,
       sum(amount) AS revenue
FROM (
    SELECT *, (SELECT referrer FROM described_events e
               WHERE e.user_id = s.user_id AND referrer IS NOT NULL
                 AND received_at BETWEEN s.created_at - INTERVAL 168 HOUR AND s.created_at
               ORDER BY received_at DESC, referrer DESC LIMIT 1) AS referrer
    FROM sales s
)
GROUP BY ALL
