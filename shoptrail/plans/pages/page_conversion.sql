-- uses: monthly_actions
WITH moves AS (
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
    FROM monthly_actions
), counted AS (
    SELECT step, count(*) FILTER (next_page = step + 1) AS transition_count, count(page_id) AS visits
    FROM range(1, 7) AS steps(step) LEFT JOIN moves ON page_id = step
    GROUP BY step
)
SELECT step::INT AS step, step AS from_page, step + 1 AS to_page, transition_count,
       coalesce(lag(transition_count) OVER (ORDER BY step), visits) AS base_count,
       transition_count / nullif(base_count, 0) AS convert_rate
FROM counted
