-- uses: valid_clicks
SELECT DISTINCT click_time, province, city, user_id, ad_id FROM valid_clicks
