-- uses: unbanned_clicks, valid_actions
SELECT message_id, user_id, ad_id, click_time, session_id, pay_time, epoch_ms(pay_time) - epoch_ms(click_time) AS lag_ms
FROM unbanned_clicks
JOIN (SELECT DISTINCT user_id, session_id, action_time AS pay_time FROM valid_actions WHERE len(pay_product_ids) > 0) USING (user_id)
WHERE lag_ms BETWEEN 0 AND 3600000
