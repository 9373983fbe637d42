SELECT user_id, currency, count(*) AS total_transactions, round(sum(amount), 2) AS lifetime_value,
       (((sum(amount) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)) * 0.01)::DECIMAL(38, 2)
           AS avg_order_value,
       min(created_at) AS first_transaction_at, max(created_at) AS last_transaction_at,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, currency) = 1
                  AS is_main_currency
FROM sales SEMI JOIN raw_users USING (user_id)
GROUP BY 1, 2
