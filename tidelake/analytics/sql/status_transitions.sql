SELECT from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT txn_id) AS txn_count,
       avg(taken) AS avg_seconds, max(taken) AS max_seconds
FROM (
    SELECT *, lag(status) OVER in_order AS from_status,
           date_diff('microsecond', lag(updated_at) OVER in_order, updated_at) / 1e6 AS taken
    FROM (SELECT DISTINCT txn_id, updated_at, status FROM payment_rows)
    WHERE status IS NOT NULL AND updated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY txn_id ORDER BY updated_at, status)
)
WHERE from_status <> status GROUP BY ALL
