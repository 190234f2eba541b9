-- uses: valid_clicks
SELECT date_trunc('hour', click_time) AS hour_start, count(*) AS click_count, count(*) FILTER (delay < 0) AS early_clicks,
       count(*) FILTER (delay > 5000) AS over_5s, count(*) FILTER (delay > 3600000) AS over_1h,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_ms,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_ms, max(delay) AS max_ms
FROM (SELECT *, floor((epoch_us(arrival_time) - epoch_us(click_time)) / 1000)::BIGINT AS delay FROM valid_clicks)
GROUP BY 1
