SELECT txn_type, count(*) AS total_rows, count(*) FILTER (amount IS NULL) AS null_rows,
       count(*) FILTER (amount = 0) AS zero_rows, count(*) FILTER (amount < 0) AS negative_rows,
       null_rows + zero_rows + negative_rows AS failing_rows,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS negative_total, failing_rows = 0 AS passed
FROM payment_rows GROUP BY txn_type
