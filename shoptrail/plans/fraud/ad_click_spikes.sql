-- uses: unbanned_clicks
WITH minutes AS (
    SELECT ad_id, minute_start, sum(clicks)::BIGINT AS click_count, count(*) AS user_count,
           first(user_id ORDER BY clicks DESC, user_id) AS top_user_id
    FROM (SELECT ad_id, minute_start, user_id, count(*) AS clicks FROM unbanned_clicks GROUP BY ALL)
    GROUP BY ad_id, minute_start
    HAVING click_count >= 10
)
SELECT *
FROM (SELECT ad_id, minute_start, click_count,
             (SELECT count(*) FROM unbanned_clicks c
              WHERE c.ad_id = m.ad_id AND click_time >= m.minute_start - INTERVAL 60 MINUTE
                AND click_time < m.minute_start) AS prior_hour_clicks,
             user_count, top_user_id
      FROM minutes m)
WHERE 12 * click_count > prior_hour_clicks
