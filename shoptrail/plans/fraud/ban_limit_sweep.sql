-- uses: valid_clicks
WITH clickers AS (
    SELECT user_id, max(clicks) AS peak, sum(clicks) AS clicks, user_id IN (FROM ad_blacklist) AS listed
    FROM (SELECT click_date, user_id, ad_id, count(*) AS clicks FROM valid_clicks GROUP BY ALL)
    GROUP BY user_id
)
SELECT daily_limit, (SELECT count(*) FROM clickers WHERE peak > daily_limit) AS users_over,
       (SELECT count(*) FROM clickers WHERE peak > daily_limit AND listed) AS listed_over,
       (SELECT count(*) FROM clickers WHERE peak <= daily_limit AND listed) AS listed_under,
       (SELECT coalesce(sum(clicks), 0)::BIGINT FROM clickers WHERE peak > daily_limit) AS their_clicks
FROM (SELECT unnest([10, 25, 50, 100, 200]) AS daily_limit)
