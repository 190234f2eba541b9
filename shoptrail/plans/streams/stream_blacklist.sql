-- uses: screened_clicks
SELECT user_id, min(banned_at) AS banned_at, count(*) FILTER (accepted) AS accepted_clicks,
       count(*) FILTER (NOT accepted) AS dropped_clicks
FROM (FROM ad_blacklist UNION SELECT user_id FROM screened_clicks WHERE banned_at IS NOT NULL)
LEFT JOIN screened_clicks USING (user_id)
GROUP BY user_id
