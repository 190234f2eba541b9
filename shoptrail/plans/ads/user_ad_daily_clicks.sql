-- uses: unbanned_clicks
SELECT click_date, user_id, ad_id, count(*) AS click_count FROM unbanned_clicks GROUP BY ALL
