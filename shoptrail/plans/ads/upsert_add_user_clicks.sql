-- uses: user_ad_daily_clicks, stored_user_clicks
SELECT click_date, user_id, ad_id, coalesce(s.click_count, 0) AS previous_count,
       coalesce(s.click_count, 0) + coalesce(c.click_count, 0) AS click_count
FROM stored_user_clicks s FULL JOIN user_ad_daily_clicks c USING (click_date, user_id, ad_id)
