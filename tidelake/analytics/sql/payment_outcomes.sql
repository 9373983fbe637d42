SELECT date_trunc('week', created_at)::DATE AS week_start, method, count(*) AS txn_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (status = 'refunded') AS refunded_count,
       failed_count / txn_count AS failure_rate
FROM (
    SELECT DISTINCT ON (txn_id) created_at, status, doc ->> '$.method' AS method
    FROM staged_payments LEFT JOIN sound_json ON text = metadata
    ORDER BY recency, method DESC
)
GROUP BY 1, 2
