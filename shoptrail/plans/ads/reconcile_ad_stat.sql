-- uses: city_ad_clicks, stored_city_clicks
SELECT click_date, province, city, ad_id, s.click_count AS stored_count, c.click_count AS log_count,
       CASE WHEN stored_count IS NULL THEN 'missing' WHEN log_count IS NULL THEN 'stray'
            WHEN stored_count < log_count THEN 'too_low' ELSE 'too_high' END AS verdict
FROM stored_city_clicks s FULL JOIN city_ad_clicks c USING (click_date, province, city, ad_id)
WHERE stored_count IS DISTINCT FROM log_count
  AND click_date IN (SELECT click_date FROM stored_city_clicks INTERSECT SELECT click_date FROM city_ad_clicks)
