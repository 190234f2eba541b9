-- uses: unbanned_clicks
SELECT minute_start, ad_id, count(*) AS click_count,
       minute_start >= max(minute_start) OVER () - INTERVAL 59 MINUTE AS in_last_hour
FROM unbanned_clicks
GROUP BY minute_start, ad_id
