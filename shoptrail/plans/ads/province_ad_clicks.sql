-- uses: unbanned_clicks
SELECT click_date, province, ad_id, count(*) AS click_count FROM unbanned_clicks GROUP BY ALL
