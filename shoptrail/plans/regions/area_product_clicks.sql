-- uses: valid_actions
SELECT area, click_product_id AS product_id, count(*) AS click_count, count(DISTINCT city_id) AS city_count,
       array_to_string(list_sort(list(DISTINCT city_id || ':' || city_name)), ',') AS city_infos
FROM valid_actions JOIN city_info USING (city_id)
WHERE click_product_id IS NOT NULL
GROUP BY 1, 2
