-- uses: valid_actions
WITH counts AS (
    SELECT action_time::DATE AS action_date, area, product_id, product_name, count(*) AS click_count
    FROM valid_actions JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id
    GROUP BY ALL
)
SELECT action_date, area, row_number() OVER (PARTITION BY action_date, area ORDER BY click_count DESC, product_id)::INT AS ranking,
       product_id, product_name, click_count
FROM counts
QUALIFY ranking <= 3
