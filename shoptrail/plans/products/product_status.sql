SELECT product_id, product_name,
       CASE WHEN NOT json_valid(extend_info) THEN 'Third Party'
            WHEN json_extract_string(extend_info, '$.product_status') = '0' THEN 'Self'
            ELSE 'Third Party' END AS product_status
FROM product_info
