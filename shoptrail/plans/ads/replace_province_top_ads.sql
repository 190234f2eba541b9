-- uses: province_top_ads, stored_city_clicks
SELECT *, 'log' AS origin FROM province_top_ads
UNION ALL
SELECT click_date, province,
       row_number() OVER (PARTITION BY click_date, province ORDER BY sum(click_count) DESC, ad_id)::INT AS ranking,
       ad_id, sum(click_count)::BIGINT, 'stored'
FROM stored_city_clicks ANTI JOIN province_top_ads USING (click_date, province)
GROUP BY click_date, province, ad_id
QUALIFY ranking <= 3
