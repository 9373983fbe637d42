WITH rated AS (
    SELECT txn_date, user_id, amount::DECIMAL(30, 4) AS amount,
           CASE WHEN s.currency = 'USD' THEN 1 ELSE (
               SELECT usd_rate FROM exchange_rates q
               WHERE upper(coalesce(q.currency, 'USD')) = s.currency
                 AND usd_rate > 0 AND rate_date <= s.txn_date
               ORDER BY rate_date DESC, published_at DESC NULLS LAST, rate_id DESC LIMIT 1
           ) END AS rate
    FROM sales s
),
converted AS (SELECT *, round(amount * rate, 4) AS usd FROM rated),
totals AS (
    SELECT 'day' AS level, txn_date, NULL::VARCHAR AS user_id, count(*) AS txn_count,
           count(*) - count(usd) AS unconverted_count,
           coalesce(sum(usd), 0)::DECIMAL(38, 4) AS revenue_usd
    FROM converted GROUP BY txn_date
    UNION ALL
    SELECT 'user', NULL, user_id, count(*), count(*) - count(usd), coalesce(sum(usd), 0)
    FROM converted GROUP BY user_id
)
SELECT t.*,
       (SELECT sum(revenue_usd) FROM totals d WHERE d.txn_date <= t.txn_date)
           AS cumulative_revenue_usd,
       user_tier
FROM totals t
LEFT JOIN user_tiers
  ON user_id IS NOT NULL AND revenue_usd >= from_value AND revenue_usd < below_value
