-- uses: monthly_actions, product_status
SELECT area,
       CASE WHEN area IN ('华北', '华东') THEN 'A Level' WHEN area IN ('华南', '华中') THEN 'B Level'
            WHEN area IN ('西南', '西北') THEN 'C Level' ELSE 'D Level' END AS area_level,
       product_id, array_to_string(list_sort(list(DISTINCT city_id || ':' || city_name)), ',') AS city_infos,
       count(*) AS click_count, product_name, p.product_status
FROM monthly_actions JOIN city_info USING (city_id) JOIN product_status p ON product_id = click_product_id
GROUP BY area, product_id, product_name, p.product_status
QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, product_id) <= 3
