SELECT created_at::DATE AS txn_date, count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount_total,
       count(DISTINCT coalesce(_ingested_at::DATE::VARCHAR, 'none')) AS load_days,
       max(_ingested_at) AS last_ingested_at
FROM raw_transactions GROUP BY ALL
