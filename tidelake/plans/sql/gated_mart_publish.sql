WITH staged AS (
    SELECT 1 AS attempt, * FROM old_payments
    UNION ALL SELECT 2, * FROM staged_payments
    UNION ALL SELECT 3, * FROM current_payments
),
attempts AS (
    SELECT attempt, count(txn_id) AS staged_rows,
           count(DISTINCT txn_id) FILTER (copies > 1) AS repeated_ids,
           count(DISTINCT (txn_date, currency)) FILTER (is_completed) AS mart_rows,
           coalesce(sum(amount) FILTER (is_completed), 0) AS revenue
    FROM (VALUES (1), (2), (3)) planned (attempt)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY attempt, txn_id) AS copies
        FROM staged) USING (attempt)
    GROUP BY ALL
)
SELECT attempt, staged_rows, repeated_ids, repeated_ids = 0 AS published,
       arg_max(mart_rows, attempt) FILTER (repeated_ids = 0) OVER so_far AS visible_rows,
       arg_max(revenue, attempt) FILTER (repeated_ids = 0) OVER so_far AS visible_revenue
FROM attempts
WINDOW so_far AS (ORDER BY attempt)
