-- uses: valid_actions
SELECT city_id, click_product_id AS product_id, count(*) AS click_count, city_name, area
FROM valid_actions JOIN city_info USING (city_id)
WHERE click_product_id IS NOT NULL
GROUP BY ALL
