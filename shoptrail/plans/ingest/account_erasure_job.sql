-- uses: checked_actions, valid_clicks
WITH owned AS (
    SELECT 'user_visit_action' AS table_name, real_date AS day, user_id, nullif(session_id, '') AS session_id
    FROM checked_actions
    UNION ALL
    SELECT 'ad_click_log', m.arrival_time::DATE, user_id, NULL FROM ad_click_log m LEFT JOIN valid_clicks USING (message_id)
    UNION ALL
    SELECT 'ad_user_click_count', if(regexp_full_match(date, '[0-9]{8}'), try_strptime(date, '%Y%m%d')::DATE, NULL),
           user_id, NULL
    FROM ad_user_click_count
), closed AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info) AS is_closed FROM owned
), marked AS (
    SELECT *, is_closed OR (user_id IS NULL AND session_id IS NOT NULL
                            AND bool_or(is_closed) OVER (PARTITION BY session_id)) AS erased
    FROM closed
)
SELECT table_name, coalesce(day::TEXT, 'unknown') AS filed_day, count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (NOT erased) AS rows_kept, count(DISTINCT user_id) FILTER (erased) AS closed_accounts
FROM marked
GROUP BY ALL
