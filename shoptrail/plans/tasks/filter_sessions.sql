-- uses: task_cohorts
SELECT task_id, session_id, user_id, age, professional, city, sex FROM task_cohorts
