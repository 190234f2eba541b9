-- uses: user_ad_daily_clicks, stored_user_clicks
SELECT c.*, coalesce(s.click_count, 0) AS previous_count
FROM user_ad_daily_clicks c LEFT JOIN stored_user_clicks s USING (click_date, user_id, ad_id)
