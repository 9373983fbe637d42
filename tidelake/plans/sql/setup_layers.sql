WITH cells AS (
    SELECT 'raw.events' AS table_name, * FROM (
        UNPIVOT (SELECT COLUMNS(*) IS NULL FROM (
            SELECT r.* REPLACE (nullif(doc::VARCHAR, 'null') AS properties)
            FROM raw_events r LEFT JOIN sound_json ON text = properties
        )) ON COLUMNS(*))
    UNION ALL SELECT 'raw.transactions', * FROM (
        UNPIVOT (SELECT COLUMNS(*) IS NULL FROM (
            SELECT r.* REPLACE (nullif(doc::VARCHAR, 'null') AS metadata)
            FROM raw_transactions r LEFT JOIN sound_json ON text = metadata
        )) ON COLUMNS(*))
    UNION ALL SELECT 'raw.users', * FROM (
        UNPIVOT (SELECT COLUMNS(*) IS NULL FROM (
            SELECT r.* REPLACE (nullif(doc::VARCHAR, 'null') AS properties)
            FROM raw_users r LEFT JOIN sound_json ON text = properties
        )) ON COLUMNS(*))
),
declared AS (
    SELECT 'raw.events' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE raw_events)
    UNION ALL SELECT 'raw.transactions', row_number() OVER (), * FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'raw.users', row_number() OVER (), * FROM (DESCRIBE raw_users)
)
SELECT d.table_name, column_name, place::INT AS position,
       CASE WHEN column_name IN ('properties', 'metadata') THEN 'variant'
            WHEN column_type = 'VARCHAR' THEN 'string'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       place = 1 AS required, count(value) AS row_count, count(*) FILTER (value) AS null_count
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND name = column_name
GROUP BY ALL
