-- uses: valid_clicks, stored_user_clicks
-- Each delivery's blacklist is worked out from scratch, over all messages delivered so far.
WITH delivered AS (
    SELECT delivery::INT AS delivery, c.*, coalesce(s.click_count, 0) AS earlier,
           time_bucket(INTERVAL 5 SECOND, arrival_time) AS slot, user_id IN (FROM ad_blacklist) AS listed
    FROM valid_clicks c LEFT JOIN stored_user_clicks s USING (click_date, user_id, ad_id)
    JOIN range(4) AS deliveries(delivery) ON (message_id % 4 + 4) % 4 <= delivery
), totalled AS (
    SELECT *, earlier + count(*) OVER (PARTITION BY delivery, click_date, user_id, ad_id ORDER BY slot) AS total
    FROM delivered
), screened AS (
    SELECT *, min(slot) FILTER (total > 100 AND NOT listed) OVER (PARTITION BY delivery, user_id) AS banned_at,
           NOT listed AND slot <= coalesce(banned_at, slot) AS accepted
    FROM totalled
), followed AS (
    SELECT *, lag(accepted) OVER (PARTITION BY message_id ORDER BY delivery) AND NOT accepted AS withdrawn FROM screened
), listed_users AS (
    SELECT unnest([0, 1, 2, 3]) AS delivery, user_id FROM ad_blacklist
    UNION SELECT delivery, user_id FROM screened WHERE banned_at IS NOT NULL
)
SELECT delivery, user_id, min(banned_at) AS banned_at, count(*) FILTER (accepted) AS accepted_clicks,
       count(*) FILTER (NOT accepted) AS dropped_clicks, count(*) FILTER (withdrawn) AS withdrawn_clicks
FROM listed_users LEFT JOIN followed USING (delivery, user_id)
GROUP BY ALL
