SELECT CASE grouping(txn_month, txn_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'currency' END
           AS level,
       currency, txn_month, txn_type, count(*) AS txn_count,
       count(DISTINCT user_id) AS unique_customers, sum(amount) AS gross_revenue,
       coalesce(sum(amount) FILTER (amount > 1000), 0) AS high_value_revenue
FROM sales GROUP BY currency, ROLLUP (txn_month, txn_type)
