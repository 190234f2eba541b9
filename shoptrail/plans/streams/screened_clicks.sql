-- uses: valid_clicks, stored_user_clicks
-- Until their ban all of a user's clicks are accepted, so the ban falls in the first slot with a total over 100.
WITH slotted AS (
    SELECT c.*, coalesce(s.click_count, 0) AS earlier, time_bucket(INTERVAL 5 SECOND, arrival_time) AS slot
    FROM valid_clicks c LEFT JOIN stored_user_clicks s USING (click_date, user_id, ad_id)
), totalled AS (
    SELECT *, earlier + count(*) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY slot) AS total,
           user_id IN (FROM ad_blacklist) AS listed
    FROM slotted
)
SELECT *, NOT listed AND slot <= coalesce(banned_at, slot) AS accepted
FROM (SELECT *, min(slot) FILTER (total > 100 AND NOT listed) OVER (PARTITION BY user_id) AS banned_at FROM totalled)
