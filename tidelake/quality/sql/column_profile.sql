WITH cells (table_name, column_name, text) AS (
    SELECT 'raw_events', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_events) ON COLUMNS(*))
    UNION ALL SELECT 'raw_transactions', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions) ON COLUMNS(*))
    UNION ALL SELECT 'raw_users', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_users) ON COLUMNS(*))
),
declared (table_name, column_name, row_count) AS (
    SELECT 'raw_events', column_name, (SELECT count(*) FROM raw_events) FROM (DESCRIBE raw_events)
    UNION ALL SELECT 'raw_transactions', column_name, (SELECT count(*) FROM raw_transactions)
    FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'raw_users', column_name, (SELECT count(*) FROM raw_users)
        FROM (DESCRIBE raw_users)
)
SELECT table_name, column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_count,
       count(text) AS distinct_count, coalesce(max(n), 0) AS top_value_rows
FROM declared LEFT JOIN (SELECT *, count(*) AS n
    FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY 1, 2, 3
