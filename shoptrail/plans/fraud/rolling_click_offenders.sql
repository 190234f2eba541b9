-- uses: valid_clicks
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, ad_id, click_date) AS day_clicks,
           count(*) OVER (PARTITION BY user_id, ad_id ORDER BY epoch_ms(click_time) RANGE 86399999 PRECEDING) AS recent_clicks
    FROM valid_clicks
)
SELECT user_id, ad_id, max(recent_clicks) AS peak_clicks, min(click_time) FILTER (recent_clicks > 100) AS first_exceeded_at,
       max(day_clicks) > 100 AS caught_by_daily_rule
FROM loads
GROUP BY user_id, ad_id
HAVING peak_clicks > 100
