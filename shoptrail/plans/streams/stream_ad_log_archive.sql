-- uses: valid_clicks
SELECT CASE WHEN click_date IS NULL THEN 'rejects' ELSE 'archive' END AS destination,
       coalesce(click_date, m.arrival_time::DATE) AS folder_date, count(*) AS row_count,
       count(DISTINCT message_id) AS message_count, min(message_id) AS lowest_message_id, max(message_id) AS highest_message_id
FROM ad_click_log m LEFT JOIN valid_clicks USING (message_id)
GROUP BY ALL
