SELECT DISTINCT ON (user_id) user_id, email, plan, country, created_at, updated_at, _ingested_at,
       CASE WHEN is_old THEN 'kept'
            WHEN bool_or(is_old) OVER (PARTITION BY user_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM user_rows
ORDER BY _ingested_at DESC, updated_at DESC, created_at DESC, email DESC, properties DESC
