-- uses: session_report_figures, page_conversion, area_top_products
FROM session_report_figures
UNION ALL
SELECT 'page_split_convert_rate', from_page || '_' || to_page, unnest(['transition_count', 'convert_rate']),
       unnest([transition_count::DOUBLE, convert_rate])
FROM page_conversion
UNION ALL
SELECT 'area_top3_product', area || ':' || product_id, 'click_count', click_count FROM area_top_products
UNION ALL SELECT 'warehouse', 'user_visit_action', 'rows', count(*) FROM user_visit_action
UNION ALL SELECT 'warehouse', 'user_info', 'rows', count(*) FROM user_info
UNION ALL SELECT 'warehouse', 'product_info', 'rows', count(*) FROM product_info
