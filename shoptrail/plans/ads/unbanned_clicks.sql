-- uses: valid_clicks
SELECT * FROM valid_clicks ANTI JOIN ad_blacklist USING (user_id)
