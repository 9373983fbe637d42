SELECT txn_date, currency, count(*) FILTER (is_completed) AS counted_rows,
       count(*) FILTER (NOT is_completed) AS missed_rows,
       coalesce(sum(amount) FILTER (is_completed), 0) AS counted_revenue,
       sum(amount) FILTER (NOT is_completed) AS missed_revenue,
       missed_revenue / sum(amount) AS missed_share
FROM staged_payments WHERE status = 'completed'
GROUP BY 1, 2 HAVING missed_rows > 0
