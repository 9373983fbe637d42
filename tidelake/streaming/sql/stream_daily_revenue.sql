SELECT txn_date, currency, count(*) AS txn_count, sum(amount) AS gross_revenue,
       count(*) FILTER (amount > 1000) AS high_value_count,
       coalesce(sum(amount) FILTER (amount > 1000), 0) AS high_value_revenue
FROM current_payments WHERE is_completed GROUP BY ALL
