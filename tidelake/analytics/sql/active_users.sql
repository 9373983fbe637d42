WITH user_days AS (
    SELECT DISTINCT user_id, event_date AS active_on,
           min(event_date) OVER (PARTITION BY user_id) AS first_on
    FROM staged_events
)
SELECT event_date, count(DISTINCT user_id) FILTER (active_on = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = event_date) AS new_users,
       daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT event_date FROM staged_events)
JOIN user_days ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY 1
