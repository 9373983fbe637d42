WITH RECURSIVE holdings AS (
    SELECT user_id, 'email ' || lower(trim(email, ' ')) AS shared
        FROM raw_users WHERE trim(email, ' ') <> ''
    UNION
    SELECT user_id, 'session ' || session_id
    FROM raw_events SEMI JOIN raw_users USING (user_id) WHERE session_id <> ''
),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM holdings a JOIN holdings b USING (shared)),
grouped (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM raw_users
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM grouped changed JOIN links ON one = changed.user_id
    JOIN recurring.grouped held ON held.user_id = other AND held.group_id > changed.group_id
    GROUP BY other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
