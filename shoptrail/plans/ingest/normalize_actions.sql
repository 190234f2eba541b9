-- uses: valid_actions
SELECT * REPLACE (
           nullif(array_to_string(order_category_ids, ','), '') AS order_category_ids,
           nullif(array_to_string(order_product_ids, ','), '') AS order_product_ids,
           nullif(array_to_string(pay_category_ids, ','), '') AS pay_category_ids,
           nullif(array_to_string(pay_product_ids, ','), '') AS pay_product_ids)
FROM valid_actions
