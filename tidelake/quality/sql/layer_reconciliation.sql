SELECT currency, fate, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM (
    SELECT currency, amount,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY txn_id, is_valid ORDER BY recency) > 1
                    THEN 'superseded'
                WHEN is_completed THEN 'revenue' ELSE 'not_completed' END AS fate
    FROM payment_rows
)
GROUP BY ALL
