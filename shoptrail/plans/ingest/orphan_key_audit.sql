-- uses: valid_actions
WITH product_uses AS (
    SELECT 'click_product_id' AS column_name, click_product_id AS product_id, session_id, action_time FROM valid_actions
    UNION ALL
    SELECT 'order_product_ids', unnest(order_product_ids), session_id, action_time FROM valid_actions
    UNION ALL
    SELECT 'pay_product_ids', unnest(pay_product_ids), session_id, action_time FROM valid_actions
), orphans(column_name, missing_id, session_id, action_time) AS (
    SELECT * FROM product_uses ANTI JOIN product_info USING (product_id)
    UNION ALL
    SELECT 'user_id', user_id, session_id, action_time FROM valid_actions ANTI JOIN user_info USING (user_id)
    UNION ALL
    SELECT 'city_id', city_id, session_id, action_time FROM valid_actions ANTI JOIN city_info USING (city_id)
)
SELECT column_name, missing_id, count(*) AS use_count, count(DISTINCT session_id) AS session_count,
       min(action_time) AS first_seen, max(action_time) AS last_seen
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
