-- uses: valid_actions
WITH paused AS (
    SELECT *, date_diff('second', lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time), action_time) AS pause
    FROM valid_actions WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY action_time) AS visit_no
    FROM paused
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS action_count,
       count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY ALL
