WITH members AS (
    SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM staged_events GROUP BY user_id
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM staged_events JOIN members USING (user_id)
GROUP BY 1, 2, 3
