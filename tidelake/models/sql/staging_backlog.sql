WITH raw_rows AS (
    SELECT 'stg_events' AS model, event_id AS id, _ingested_at,
           user_id IS NOT NULL AND received_at IS NOT NULL AS is_valid
    FROM raw_events
    UNION ALL SELECT 'stg_transactions', txn_id, _ingested_at, is_valid FROM payment_rows
),
marks AS (
    SELECT model, max(_ingested_at) FILTER (is_valid AND _ingested_at <= TIMESTAMP '2024-02-15')
               AS high_water_mark
    FROM (VALUES ('stg_events'), ('stg_transactions')) models (model)
    LEFT JOIN raw_rows USING (model)
    GROUP BY ALL
),
waiting AS (
    SELECT raw_rows.* FROM raw_rows JOIN marks USING (model)
    WHERE high_water_mark IS NULL OR _ingested_at > high_water_mark
)
SELECT model, high_water_mark, count(id) AS waiting_rows, count(id) FILTER (is_valid) AS valid_rows,
       count(DISTINCT id) FILTER (is_valid) AS valid_ids, min(_ingested_at) AS waiting_since
FROM marks LEFT JOIN waiting USING (model)
GROUP BY ALL
