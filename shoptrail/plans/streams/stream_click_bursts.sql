-- uses: valid_clicks
WITH gaps AS (
    SELECT *, epoch_ms(click_time) - lag(epoch_ms(click_time)) OVER (PARTITION BY user_id, ad_id ORDER BY click_time) AS gap
    FROM valid_clicks
), runs AS (
    SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY user_id, ad_id ORDER BY click_time) AS run FROM gaps
)
SELECT user_id, ad_id, min(click_time) AS burst_start, max(click_time) AS burst_end, count(*) AS click_count
FROM runs
GROUP BY user_id, ad_id, run
HAVING count(*) >= 5
