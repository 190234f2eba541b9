-- uses: province_ad_clicks
SELECT click_date, province,
       row_number() OVER (PARTITION BY click_date, province ORDER BY click_count DESC, ad_id)::INT AS ranking, ad_id, click_count
FROM province_ad_clicks
QUALIFY ranking <= 3
