-- uses: valid_clicks
SELECT user_id, count(*) AS offence_count, min(click_date) AS first_offence_date, max(clicks) AS peak_clicks,
       user_id NOT IN (FROM ad_blacklist) AS newly_listed
FROM (SELECT click_date, user_id, ad_id, count(*) AS clicks FROM valid_clicks GROUP BY ALL)
WHERE clicks > 100
GROUP BY user_id
