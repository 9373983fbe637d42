WITH states AS (
    SELECT state, count(txn_id) AS staged_rows, coalesce(sum(amount), 0) AS staged_amount,
           count(DISTINCT (txn_date, currency)) FILTER (is_completed) AS mart_rows,
           coalesce(sum(amount) FILTER (is_completed), 0) AS mart_revenue
    FROM (VALUES ('old'), ('new')) both_states (state)
    LEFT JOIN (
        SELECT 'old' AS state, * FROM old_payments UNION ALL SELECT 'new', * FROM current_payments
    ) USING (state)
    GROUP BY ALL
),
moments (moment, staging, mart) AS (
    VALUES ('start', 'old', 'old'), ('first_stop', 'old', 'old'),
           ('second_stop', 'new', 'old'), ('finished', 'new', 'new')
)
SELECT moment, s.staged_rows, s.staged_amount, m.mart_rows, m.mart_revenue
FROM moments JOIN states s ON s.state = staging JOIN states m ON m.state = mart
