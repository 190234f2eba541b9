-- uses: category_mentions
WITH clicked AS (
    SELECT *, min(action_time) FILTER (kind = 'click') OVER (PARTITION BY session_id, category_id) AS first_click
    FROM category_mentions
), ordered AS (
    SELECT *, min(action_time) FILTER (kind = 'order' AND action_time >= first_click)
                  OVER (PARTITION BY session_id, category_id) AS first_order
    FROM clicked
    WHERE first_click IS NOT NULL
)
SELECT category_id, count(DISTINCT session_id) AS clicked_sessions,
       count(DISTINCT session_id) FILTER (first_order IS NOT NULL) AS ordered_sessions,
       count(DISTINCT session_id) FILTER (kind = 'pay' AND action_time >= first_order) AS paid_sessions,
       ordered_sessions / clicked_sessions AS order_rate, paid_sessions / nullif(ordered_sessions, 0) AS pay_rate
FROM ordered
GROUP BY category_id
