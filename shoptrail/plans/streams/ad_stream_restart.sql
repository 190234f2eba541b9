-- uses: stream_blacklist
SELECT click_date, user_id, ad_id, sum(click_count)::BIGINT AS click_count,
       user_id IN (SELECT user_id FROM stream_blacklist) AS banned
FROM (FROM stored_user_clicks UNION ALL SELECT click_date, user_id, ad_id, 1 FROM screened_clicks WHERE accepted)
GROUP BY click_date, user_id, ad_id
