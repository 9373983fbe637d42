WITH members AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM raw_users WHERE created_at IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, currency, date_diff('month', cohort_month, txn_month)::INT
           AS months_since_signup,
       cohort_size, count(DISTINCT user_id) AS buyers, sum(amount) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month, currency ORDER BY months_since_signup)
           / cohort_size AS cumulative_revenue_per_user
FROM sales JOIN members USING (user_id)
GROUP BY 1, 2, 3, 4
