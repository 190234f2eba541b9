-- uses: city_ad_clicks, stored_city_clicks
SELECT click_date, province, city, ad_id, coalesce(c.click_count, s.click_count) AS click_count,
       CASE WHEN c.click_count IS NULL THEN 'kept' WHEN s.click_count IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored_city_clicks s FULL JOIN city_ad_clicks c USING (click_date, province, city, ad_id)
