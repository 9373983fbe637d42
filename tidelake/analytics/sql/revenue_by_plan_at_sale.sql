SELECT txn_month, currency, plan, count(*) AS txn_count, sum(amount) AS gross_revenue
FROM (
    SELECT *, (SELECT plan FROM user_rows u
               WHERE u.user_id = s.user_id AND u.valid_from <= s.created_at
               ORDER BY u.valid_from DESC, u._ingested_at DESC, plan DESC LIMIT 1) AS plan
    FROM sales s
)
GROUP BY ALL
