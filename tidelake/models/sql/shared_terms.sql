-- Named subqueries that the statements in every sql/ folder may use.
WITH json_texts AS (
    SELECT properties AS text FROM raw_events
    UNION SELECT metadata FROM raw_transactions
    UNION SELECT properties FROM raw_users
),
-- JSON that parses and repeats no key, with its keys sorted.
sound_json AS (
    SELECT text, json_normalize(doc)::JSON AS doc
    FROM (SELECT text, CASE WHEN json_valid(text) THEN text END::JSON AS doc FROM json_texts)
    WHERE doc IS NOT NULL
      AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(doc))
),
staged_events AS (
    SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type),
           event_type AS raw_event_type,
           received_at::DATE AS event_date,
           hour(received_at)::INT AS event_hour,
           coalesce(_ingested_at <= TIMESTAMP '2024-02-15', true) AS is_old
    FROM raw_events
    WHERE user_id IS NOT NULL AND received_at IS NOT NULL
),
described_events AS (
    SELECT e.*, doc ->> '$.page' AS page, doc ->> '$.referrer' AS referrer,
           TRY_CAST(doc ->> '$.duration_ms' AS DECIMAL(38, 0)) AS duration_ms
    FROM staged_events e LEFT JOIN sound_json ON text = properties
),
current_events AS (
    SELECT *, bool_or(is_old) OVER (PARTITION BY event_id) AS was_stored
    FROM staged_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY _ingested_at DESC, _source_file DESC, _row_number DESC, received_at DESC,
                 user_id DESC, raw_event_type DESC, session_id DESC
    ) = 1
),
-- Every raw payment row; `recency` is 1 for the latest version of an id.
payment_rows AS (
    SELECT txn_id, user_id, amount, upper(coalesce(r.currency, 'USD')) AS currency,
           lower(trim(r.status, ' ')) AS status, lower(trim(type, ' ')) AS txn_type,
           created_at, updated_at, created_at::DATE AS txn_date,
           coalesce(r.status = 'completed', false) AS is_completed,
           CASE WHEN amount > 1000 THEN 'high' WHEN amount > 100 THEN 'medium' ELSE 'low' END
               AS amount_tier,
           _ingested_at, metadata, r.status AS raw_status,
           date_trunc('month', created_at)::DATE AS txn_month,
           coalesce(amount > 0 AND created_at IS NOT NULL, false) AS is_valid,
           coalesce(_ingested_at <= TIMESTAMP '2024-02-15', true) AS is_old,
           rank() OVER (
               PARTITION BY txn_id
               ORDER BY _ingested_at DESC, updated_at DESC, amount DESC, created_at DESC,
                        r.status DESC, r.currency DESC, user_id DESC, type DESC
           ) AS recency
    FROM raw_transactions r
),
staged_payments AS (SELECT * FROM payment_rows WHERE is_valid),
sales AS (SELECT * FROM staged_payments WHERE is_completed),
current_payments AS (SELECT DISTINCT ON (txn_id) * FROM staged_payments ORDER BY recency),
old_payments AS (SELECT DISTINCT ON (txn_id) * FROM staged_payments WHERE is_old ORDER BY recency),
user_rows AS (
    SELECT u.*, doc ->> '$.plan' AS plan, doc ->> '$.country' AS country,
           coalesce(updated_at, created_at) AS valid_from,
           coalesce(_ingested_at <= TIMESTAMP '2024-02-15', true) AS is_old
    FROM raw_users u LEFT JOIN sound_json ON text = properties
),
user_tiers (user_tier, from_value, below_value) AS (
    VALUES ('bronze', 0, 100), ('silver', 100, 1000), ('gold', 1000, 10000),
           ('platinum', 10000, 1000000000000000000000000000000)
),
buyer_tiers AS (
    SELECT user_id, user_tier
    FROM (SELECT user_id, sum(amount) AS spent FROM sales GROUP BY ALL)
    JOIN user_tiers ON spent >= from_value AND spent < below_value
),
pipes (pipe_name, prefix) AS (
    VALUES ('EVENTS_PIPE', 'raw/events/'), ('TRANSACTIONS_PIPE', 'raw/transactions/')
)
