WITH versions AS (
    SELECT DISTINCT ON (user_id, valid_from) user_id, valid_from, email, plan
    FROM user_rows WHERE valid_from IS NOT NULL
    ORDER BY _ingested_at DESC, email DESC, plan DESC
),
openings AS (
    SELECT * FROM versions
    WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
         OR email IS DISTINCT FROM lag(email) OVER in_time
         OR plan IS DISTINCT FROM lag(plan) OVER in_time
)
SELECT user_id, (row_number() OVER in_time)::INT AS version, email, plan, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
