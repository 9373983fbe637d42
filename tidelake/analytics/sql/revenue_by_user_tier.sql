SELECT txn_month, currency, coalesce(user_tier, 'unknown') AS user_tier, count(*) AS txn_count,
       count(DISTINCT user_id) AS unique_customers, sum(amount) AS gross_revenue,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY txn_month, currency) AS revenue_share
FROM sales LEFT JOIN (FROM buyer_tiers SEMI JOIN raw_users USING (user_id)) USING (user_id)
GROUP BY 1, 2, 3
