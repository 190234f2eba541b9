-- uses: unbanned_clicks
WITH counts AS (
    SELECT minute_start + to_minutes(later) AS window_end, ad_id, count(*) AS click_count
    FROM (SELECT minute_start, ad_id, unnest(range(1, 61)) AS later FROM unbanned_clicks
          WHERE arrival_time <= click_time + INTERVAL 60 MINUTE)
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY click_count DESC, ad_id)::INT AS ranking,
       ad_id, click_count, sum(click_count) OVER (PARTITION BY window_end)::BIGINT AS window_clicks
FROM counts
QUALIFY ranking <= 3
