-- uses: valid_clicks, stored_user_clicks
WITH local_clicks AS (
    SELECT * REPLACE ((click_time + INTERVAL 8 HOUR)::DATE AS click_date),
           time_bucket(INTERVAL 5 SECOND, arrival_time) AS slot, user_id IN (FROM ad_blacklist) AS listed
    FROM valid_clicks
), totalled AS (
    SELECT *, coalesce(click_count, 0) + count(*) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY slot) AS total
    FROM local_clicks LEFT JOIN stored_user_clicks USING (click_date, user_id, ad_id)
), screened AS (
    SELECT *, NOT listed AND slot <= coalesce(min(slot) FILTER (total > 100) OVER (PARTITION BY user_id), slot) AS accepted
    FROM totalled
), counts AS (
    SELECT click_date, province, city, ad_id, count(*) FILTER (accepted) AS accepted_clicks,
           count(*) FILTER (NOT accepted) AS dropped_clicks
    FROM screened
    GROUP BY ALL
), ranked AS (
    SELECT click_date, province, ad_id, sum(accepted_clicks) > 0
           AND row_number() OVER (PARTITION BY click_date, province ORDER BY sum(accepted_clicks) DESC, ad_id) <= 3 AS in_top3
    FROM counts
    GROUP BY click_date, province, ad_id
)
SELECT * FROM counts JOIN ranked USING (click_date, province, ad_id)
