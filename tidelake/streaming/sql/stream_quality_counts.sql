SELECT date_trunc('hour', _ingested_at) AS ingest_hour, count(*) AS total_rows,
       count(*) FILTER ((amount > 0) IS NOT true) AS bad_amount,
       count(*) FILTER (created_at IS NULL) AS null_created_at,
       count(*) FILTER (is_valid) AS valid_rows,
       count(user_id) FILTER (is_valid AND user_id NOT IN (SELECT user_id
           FROM raw_users)) AS unknown_user
FROM payment_rows GROUP BY 1
