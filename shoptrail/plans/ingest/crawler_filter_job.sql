-- uses: valid_actions, session_summary
WITH recent AS (
    SELECT session_id,
           count(*) OVER (PARTITION BY session_id ORDER BY action_time RANGE INTERVAL 59 SECOND PRECEDING) AS actions
    FROM valid_actions
), paces AS (
    SELECT session_id, user_id, visit_length, step_length, max(actions) AS peak_actions
    FROM session_summary JOIN recent USING (session_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN peak_actions > 60 THEN 'too_fast'
            WHEN visit_length > 86400 THEN 'too_long'
            WHEN user_id IN (SELECT user_id FROM paces WHERE peak_actions > 60 OR visit_length > 86400) THEN 'same_account'
            ELSE 'kept' END AS verdict
FROM paces
