WITH old_days AS (
    SELECT txn_date, currency, count(*) AS n, sum(amount) AS revenue
    FROM old_payments WHERE is_completed GROUP BY ALL
),
new_days AS (
    SELECT txn_date, currency, count(*) AS n, sum(amount) AS revenue
    FROM current_payments WHERE is_completed GROUP BY ALL
)
SELECT txn_date, currency, coalesce(o.n, 0) AS old_count, coalesce(c.n, 0) AS new_count,
       coalesce(o.revenue, 0) AS old_revenue, coalesce(c.revenue, 0) AS new_revenue,
       new_revenue - old_revenue AS revenue_change
FROM old_days o FULL JOIN new_days c USING (txn_date, currency)
WHERE txn_date < DATE '2024-02-15' AND (old_count <> new_count OR revenue_change <> 0)
