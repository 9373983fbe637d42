WITH versions AS (
    SELECT *, date_trunc('week', _ingested_at)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY txn_id) AS first_week
    FROM staged_payments WHERE _ingested_at IS NOT NULL
),
runs AS (
    SELECT week_start, count(*) AS rows_read,
           count(DISTINCT txn_id) FILTER (first_week = week_start) AS rows_inserted,
           count(DISTINCT txn_id) FILTER (first_week < week_start) AS rows_updated
    FROM versions GROUP BY week_start
),
states AS (
    SELECT DISTINCT ON (r.week_start, txn_id) r.*, amount, _ingested_at
    FROM runs r JOIN versions v ON v.week_start <= r.week_start ORDER BY recency
)
SELECT week_start, rows_read, rows_inserted, rows_updated, count(*) AS rows_after,
       sum(amount) AS amount_after, max(_ingested_at) AS mark_after
FROM states GROUP BY ALL
