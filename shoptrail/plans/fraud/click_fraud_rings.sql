-- uses: valid_clicks
WITH RECURSIVE hammering AS (
    SELECT ad_id, minute_start, user_id FROM valid_clicks GROUP BY ALL HAVING count(*) >= 5
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM hammering a JOIN hammering b USING (ad_id, minute_start)
), reachable AS (
    FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other IN (FROM ad_blacklist)) AS banned_members, user_id IN (FROM ad_blacklist) AS banned
FROM reachable
GROUP BY user_id
HAVING ring_size > 1
