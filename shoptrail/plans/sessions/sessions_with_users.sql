-- uses: monthly_actions
WITH sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
           count(*) AS step_length
    FROM monthly_actions
    GROUP BY session_id
)
SELECT user_id, session_id, start_time, end_time, step_length, date_diff('second', start_time, end_time) AS visit_length,
       age, professional, city, sex
FROM sessions JOIN user_info USING (user_id)
