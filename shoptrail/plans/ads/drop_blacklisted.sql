-- uses: valid_clicks
SELECT click_date, ad_id, count(*) FILTER (NOT banned) AS accepted_clicks, count(*) FILTER (banned) AS dropped_clicks,
       count(DISTINCT user_id) FILTER (banned) AS dropped_users
FROM (SELECT *, user_id IN (FROM ad_blacklist) AS banned FROM valid_clicks)
GROUP BY click_date, ad_id
