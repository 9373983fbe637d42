WITH marked AS (
    SELECT *, coalesce(_ingested_at >= TIMESTAMP '2024-02-15'
                       AND _ingested_at < TIMESTAMP '2024-02-22', false) AS is_bad
    FROM payment_rows
),
withdrawn AS (SELECT txn_id, count(*) AS withdrawn_rows FROM marked WHERE is_bad GROUP BY ALL),
staged_before AS (SELECT DISTINCT ON (txn_id) * FROM marked WHERE is_valid ORDER BY recency),
staged_after AS (
    SELECT DISTINCT ON (txn_id) * FROM marked WHERE is_valid AND NOT is_bad ORDER BY recency
)
SELECT txn_id, withdrawn_rows,
       CASE WHEN b.is_bad IS NOT TRUE THEN 'unchanged'
            WHEN a.amount IS NULL THEN 'removed' ELSE 'restored' END AS action,
       b.amount AS old_amount, a.amount, a.txn_date, a.is_completed, a._ingested_at
FROM withdrawn LEFT JOIN staged_before b USING (txn_id) LEFT JOIN staged_after a USING (txn_id)
