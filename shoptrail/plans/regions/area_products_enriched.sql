-- uses: area_product_clicks, product_status
SELECT product_id, * EXCLUDE (product_id) FROM area_product_clicks JOIN product_status USING (product_id)
