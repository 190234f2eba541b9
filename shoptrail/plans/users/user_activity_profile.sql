-- uses: valid_actions, valid_clicks
SELECT u.user_id, count(DISTINCT session_id) AS session_count, count(session_id) AS action_count,
       count(DISTINCT action_time::DATE) AS active_days, count(*) FILTER (len(order_product_ids) > 0) AS order_count,
       count(*) FILTER (len(pay_product_ids) > 0) AS payment_count, max(action_time) AS last_action_time,
       (SELECT o.click_category_id FROM valid_actions o WHERE o.user_id = u.user_id AND o.click_category_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category_id,
       (SELECT count(*) FROM valid_clicks c WHERE c.user_id = u.user_id) AS ad_clicks,
       u.user_id IN (FROM ad_blacklist) AS banned
FROM user_info u LEFT JOIN valid_actions a ON a.user_id = u.user_id
GROUP BY u.user_id
