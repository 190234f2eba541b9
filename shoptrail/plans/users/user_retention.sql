-- uses: valid_actions
WITH activity AS (
    SELECT user_id, action_time::DATE AS active_date, min(action_time::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM valid_actions WHERE user_id IS NOT NULL
), sizes AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY ALL
)
SELECT cohort_date, (active_date - cohort_date)::INT AS day_offset, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention_rate
FROM activity JOIN sizes USING (cohort_date)
GROUP BY 1, 2, 3
