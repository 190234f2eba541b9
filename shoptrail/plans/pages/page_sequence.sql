-- uses: valid_actions
SELECT session_id, page_id, action_time, row_number() OVER visit AS place, lead(action_time) OVER visit AS next_time,
       lead(page_id) OVER visit AS second_page, lead(page_id, 2) OVER visit AS third_page,
       lead(page_id, 3) OVER visit AS fourth_page
FROM valid_actions
WINDOW visit AS (PARTITION BY session_id ORDER BY action_time, page_id)
