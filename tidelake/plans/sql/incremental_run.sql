WITH sources AS (
    SELECT 'stg_events' AS model, max(_ingested_at) AS newest FROM raw_events
    UNION ALL SELECT 'stg_transactions', max(_ingested_at) FROM raw_transactions
),
gates AS (
    SELECT model, coalesce(newest >= TIMESTAMP '2024-02-29 23:30:00', false) AS source_fresh,
           bool_and(source_fresh) OVER () AS runs
    FROM sources
),
ids AS (
    SELECT 'stg_events' AS model, bool_or(is_old) AS stored,
           count(*) FILTER (NOT is_old) AS new_rows
    FROM staged_events GROUP BY event_id
    UNION ALL SELECT 'stg_transactions', bool_or(is_old), count(*) FILTER (NOT is_old)
    FROM staged_payments GROUP BY txn_id
)
SELECT model, if(runs, 'done', 'stale') AS outcome, source_fresh,
       count(*) FILTER (stored) AS rows_before,
       coalesce(sum(new_rows) FILTER (runs), 0)::BIGINT AS rows_read,
       count(*) FILTER (runs AND NOT stored) AS rows_inserted,
       count(*) FILTER (runs AND stored AND new_rows > 0) AS rows_updated,
       rows_before + rows_inserted AS rows_after, CASE WHEN runs THEN 0 END AS failed_tests
FROM gates LEFT JOIN ids USING (model)
GROUP BY model, runs, source_fresh
