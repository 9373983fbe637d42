SELECT txn_month, currency,
       (row_number() OVER (PARTITION BY txn_month, currency ORDER BY revenue DESC, user_id))::INT
           AS position,
       user_id, txn_count, revenue, revenue_share
FROM (
    SELECT txn_month, currency, user_id, count(*) AS txn_count, sum(amount) AS revenue,
           sum(amount) / sum(sum(amount)) OVER (PARTITION BY txn_month, currency) AS revenue_share
    FROM sales GROUP BY 1, 2, 3
)
WHERE user_id IS NOT NULL
QUALIFY position <= 10
