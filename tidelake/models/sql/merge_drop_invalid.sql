WITH changes AS (SELECT DISTINCT ON (txn_id) * FROM payment_rows WHERE NOT is_old ORDER BY recency),
finally_stored AS (
    SELECT * FROM changes WHERE is_valid
    UNION ALL SELECT * FROM old_payments ANTI JOIN changes USING (txn_id)
)
SELECT txn_id,
       CASE WHEN f.txn_id IS NULL THEN 'deleted' WHEN o.txn_id IS NULL THEN 'inserted'
            WHEN f.is_old THEN 'kept' ELSE 'updated' END AS action,
       o.amount AS old_amount, f.amount, f.txn_date, f._ingested_at
FROM old_payments o FULL JOIN finally_stored f USING (txn_id)
