-- uses: valid_actions
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
       date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS step_length,
       first(page_id ORDER BY action_time, page_id) AS entry_page, last(page_id ORDER BY action_time, page_id) AS exit_page,
       bool_or(len(pay_product_ids) > 0) AS paid
FROM valid_actions
GROUP BY session_id
