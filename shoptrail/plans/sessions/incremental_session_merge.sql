-- uses: valid_actions
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
       count(*) AS step_length, count(DISTINCT click_category_id) AS category_count, max(filed_date) AS last_filed_date
FROM valid_actions
GROUP BY session_id
