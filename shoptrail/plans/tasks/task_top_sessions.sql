-- uses: task_top_categories, task_cohorts, valid_actions
WITH clicks AS (
    SELECT task_id, click_category_id AS category_id, session_id, count(*) AS click_count
    FROM valid_actions JOIN task_cohorts USING (session_id)
    WHERE filed_date BETWEEN start_date AND end_date
    GROUP BY ALL
), best AS (
    SELECT task_id, category_id, ranking AS category_ranking FROM task_top_categories
)
SELECT task_id, category_id, category_ranking,
       row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id)::INT AS ranking,
       session_id, click_count
FROM clicks JOIN best USING (task_id, category_id)
QUALIFY ranking <= 10
