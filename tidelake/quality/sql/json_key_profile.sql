WITH parsed AS (
    SELECT * FROM (
        SELECT 'raw_events' AS table_name, properties AS text, _ingested_at FROM raw_events
        UNION ALL SELECT 'raw_transactions', metadata, _ingested_at FROM raw_transactions
        UNION ALL SELECT 'raw_users', properties, _ingested_at FROM raw_users
    ) LEFT JOIN sound_json USING (text)
),
members AS (SELECT text, key, type FROM sound_json, json_each(doc) WHERE json_type(doc) = 'OBJECT')
SELECT table_name, coalesce(key, '') AS json_key,
       CASE WHEN text IS NULL THEN 'missing' WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' WHEN type IS NULL THEN 'empty_object'
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS value_type,
       count(*) AS row_count, min(_ingested_at) AS first_ingested_at,
       max(_ingested_at) AS last_ingested_at
FROM parsed LEFT JOIN members USING (text)
GROUP BY ALL
