-- uses: unbanned_clicks
SELECT click_date, ad_id, geo_level, province, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, 'city' AS geo_level FROM unbanned_clicks
      UNION ALL
      SELECT * REPLACE ('all' AS city), 'province' FROM unbanned_clicks
      UNION ALL
      SELECT * REPLACE ('all' AS province, 'all' AS city), 'total' FROM unbanned_clicks)
GROUP BY ALL
