-- uses: valid_actions
SELECT session_id, filed_date, action_time, click_category_id AS category_id, 'click' AS kind
FROM valid_actions WHERE click_category_id IS NOT NULL
UNION ALL
SELECT session_id, filed_date, action_time, unnest(order_category_ids), 'order' FROM valid_actions
UNION ALL
SELECT session_id, filed_date, action_time, unnest(pay_category_ids), 'pay' FROM valid_actions
