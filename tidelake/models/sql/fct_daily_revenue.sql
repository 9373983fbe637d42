SELECT txn_date, currency, count(*) AS txn_count, count(DISTINCT user_id) AS unique_customers,
       sum(amount) AS gross_revenue, avg(amount) AS avg_order_value,
       quantile_cont(amount::DOUBLE, 0.5) AS median_order_value,
       quantile_cont(amount::DOUBLE, 0.95) AS p95_order_value,
       coalesce(sum(amount) FILTER (amount > 1000), 0) AS high_value_revenue,
       count(*) FILTER (amount > 1000) AS high_value_count,
       sum(sum(amount)) OVER by_day AS cumulative_revenue,
       sum(amount) / lag(sum(amount)) OVER by_day - 1 AS revenue_growth_rate,
       TIMESTAMP '2024-03-01' AS _updated_at
FROM sales
GROUP BY txn_date, currency
WINDOW by_day AS (PARTITION BY currency ORDER BY txn_date)
