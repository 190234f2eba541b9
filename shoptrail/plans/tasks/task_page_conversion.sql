-- uses: valid_actions, runnable_tasks
WITH moves AS (
    SELECT task_id, page_id, lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS next_page
    FROM valid_actions JOIN runnable_tasks ON filed_date BETWEEN start_date AND end_date
), steps AS (
    SELECT task_id, step::INT AS step, page_flow[step] AS from_page, page_flow[step + 1] AS to_page
    FROM (SELECT *, unnest(range(1, len(page_flow))) AS step FROM runnable_tasks)
), counted AS (
    SELECT s.*, count(*) FILTER (next_page = to_page) AS transition_count, count(page_id) AS visits
    FROM steps s LEFT JOIN moves m ON m.task_id = s.task_id AND page_id = from_page
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (visits),
       transition_count / nullif(coalesce(lag(transition_count) OVER (PARTITION BY task_id ORDER BY step), visits), 0) AS convert_rate
FROM counted
