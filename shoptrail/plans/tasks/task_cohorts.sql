-- uses: valid_actions, runnable_tasks
WITH sessions AS (
    SELECT task_id, session_id, min(user_id) AS user_id, count(*) AS step_length,
           date_diff('second', min(action_time), max(action_time)) AS visit_length,
           list(search_keyword) AS searched, list(click_category_id) AS clicked
    FROM valid_actions JOIN runnable_tasks ON filed_date BETWEEN start_date AND end_date
    GROUP BY task_id, session_id
)
SELECT task_id, session_id, user_id, age, professional, city, sex, visit_length, step_length, start_date, end_date
FROM sessions JOIN runnable_tasks USING (task_id) JOIN user_info USING (user_id)
WHERE (start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age)
  AND (len(professionals) = 0 OR list_contains(professionals, professional))
  AND (len(cities) = 0 OR list_contains(cities, city))
  AND (wanted_sex IS NULL OR sex = wanted_sex)
  AND (len(keywords) = 0 OR list_has_any(keywords, searched))
  AND (len(category_ids) = 0 OR list_has_any(category_ids, clicked))
