-- uses: valid_actions, runnable_tasks, product_status
SELECT task_id, area, row_number() OVER (PARTITION BY task_id, area ORDER BY count(*) DESC, product_id)::INT AS ranking,
       product_id, count(*) AS click_count, product_name, p.product_status
FROM valid_actions
JOIN runnable_tasks ON filed_date BETWEEN start_date AND end_date
JOIN city_info USING (city_id)
JOIN product_status p ON product_id = click_product_id
GROUP BY task_id, area, product_id, product_name, p.product_status
QUALIFY ranking <= 3
