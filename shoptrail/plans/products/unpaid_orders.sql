-- uses: valid_actions
WITH order_lines AS (
    SELECT *, count(*) AS units
    FROM (SELECT session_id, action_time AS order_time, unnest(order_product_ids) AS product_id FROM valid_actions)
    GROUP BY ALL
), payments AS (
    SELECT session_id, action_time AS pay_time, unnest(pay_product_ids) AS product_id FROM valid_actions
)
SELECT session_id, order_time, product_id, units,
       min(pay_time) FILTER (date_diff('second', order_time, pay_time) > 1800) AS paid_later_at
FROM order_lines LEFT JOIN payments USING (session_id, product_id)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (date_diff('second', order_time, pay_time) BETWEEN 0 AND 1800) = 0
