-- uses: valid_actions, product_status
WITH mentions AS (
    SELECT city_id, click_product_id AS product_id, 'click' AS kind FROM valid_actions
    UNION ALL
    SELECT city_id, unnest(order_product_ids), 'order' FROM valid_actions
    UNION ALL
    SELECT city_id, unnest(pay_product_ids), 'pay' FROM valid_actions
), mix AS (
    SELECT area, p.product_status, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS ordered_units, count(*) FILTER (kind = 'pay') AS paid_units
    FROM mentions JOIN city_info USING (city_id) JOIN product_status p USING (product_id)
    GROUP BY 1, 2
)
SELECT *, click_count / nullif(sum(click_count) OVER (PARTITION BY area), 0) AS click_share FROM mix
