-- uses: valid_clicks
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY click_time, province, city, user_id, ad_id) = 1 AS kept FROM valid_clicks
), fraudulent AS (
    FROM ad_blacklist
    UNION
    SELECT user_id FROM numbered WHERE kept GROUP BY user_id, ad_id, click_date HAVING count(*) > 100
)
SELECT click_date, ad_id, count(*) AS raw_clicks, count(*) FILTER (NOT kept) AS repeated_clicks,
       count(*) FILTER (kept AND void) AS void_clicks, count(*) FILTER (kept AND NOT void) AS billable_clicks
FROM (SELECT *, user_id IN (FROM fraudulent) AS void FROM numbered)
GROUP BY click_date, ad_id
