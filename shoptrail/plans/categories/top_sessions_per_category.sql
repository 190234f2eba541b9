-- uses: top_category_clicks
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS ranking,
       session_id, click_count
FROM top_category_clicks
QUALIFY ranking <= 10
