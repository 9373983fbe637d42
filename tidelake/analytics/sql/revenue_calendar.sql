WITH calendar AS (
    SELECT currency, unnest(generate_series(min(txn_date),
           max(txn_date), INTERVAL 1 DAY))::DATE AS today
    FROM sales GROUP BY currency
)
SELECT c.currency, today AS txn_date, count(*) FILTER (s.txn_date = today) AS txn_count,
       coalesce(sum(amount) FILTER (s.txn_date = today), 0) AS gross_revenue,
       coalesce(sum(amount) FILTER (s.txn_date > today - 7), 0) AS revenue_7d,
       coalesce(sum(amount), 0) AS revenue_28d,
       gross_revenue / sum(amount) FILTER (s.txn_date = today - 7) - 1 AS week_growth_rate
FROM calendar c
LEFT JOIN sales s ON s.currency = c.currency AND s.txn_date BETWEEN today - 27 AND today
GROUP BY 1, 2
