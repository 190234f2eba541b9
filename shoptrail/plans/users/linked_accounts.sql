-- uses: valid_actions
WITH RECURSIVE memberships AS (
    SELECT DISTINCT session_id, user_id FROM valid_actions WHERE user_id IS NOT NULL
), reachable AS (
    SELECT user_id, user_id AS other FROM memberships
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN memberships a ON a.user_id = r.other JOIN memberships b ON b.session_id = a.session_id
)
SELECT r.user_id, min(other) AS household_id, count(DISTINCT other) AS household_size,
       count(DISTINCT session_id) AS household_sessions
FROM reachable r JOIN memberships m ON m.user_id = r.other
GROUP BY r.user_id
