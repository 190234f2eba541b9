-- uses: unbanned_clicks, valid_actions
WITH credited AS (
    SELECT user_id, len(pay_product_ids) AS units,
           (SELECT ad_id FROM unbanned_clicks c
            WHERE c.user_id = a.user_id AND click_time BETWEEN action_time - INTERVAL 24 HOUR AND action_time
            ORDER BY click_time DESC, ad_id LIMIT 1) AS ad_id
    FROM valid_actions a
    WHERE len(pay_product_ids) > 0
)
SELECT ad_id, click_count, count(user_id) AS payment_count, count(DISTINCT user_id) AS payer_count,
       coalesce(sum(units), 0)::BIGINT AS paid_units
FROM (SELECT ad_id, count(*) AS click_count FROM unbanned_clicks GROUP BY ALL) LEFT JOIN credited USING (ad_id)
GROUP BY ALL
