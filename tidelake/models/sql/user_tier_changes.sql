WITH old_values AS (SELECT user_id, sum(amount) AS spent
    FROM old_payments WHERE is_completed GROUP BY ALL),
new_values AS (SELECT user_id, sum(amount) AS spent
    FROM current_payments WHERE is_completed GROUP BY ALL),
valued AS (
    SELECT DISTINCT user_id, coalesce(o.spent, 0) AS old_value, coalesce(n.spent, 0) AS new_value
    FROM raw_users LEFT JOIN old_values o USING (user_id) LEFT JOIN new_values n USING (user_id)
)
SELECT valued.*, o.user_tier AS old_tier, n.user_tier AS new_tier,
       if(new_value > old_value, 'up', 'down') AS direction
FROM valued
JOIN user_tiers o ON old_value >= o.from_value AND old_value < o.below_value
JOIN user_tiers n ON new_value >= n.from_value AND new_value < n.below_value
WHERE old_tier <> new_tier
