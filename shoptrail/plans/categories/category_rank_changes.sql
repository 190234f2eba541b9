-- uses: daily_category_counts
WITH ranked AS (
    SELECT action_date,
           row_number() OVER (PARTITION BY action_date
                              ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS ranking,
           category_id, click_count, order_count, pay_count
    FROM daily_category_counts
)
SELECT *,
       (SELECT o.ranking FROM ranked o WHERE o.category_id = r.category_id AND o.action_date = r.action_date - 1) AS previous_ranking,
       (SELECT sum(o.click_count)::BIGINT FROM ranked o
        WHERE o.category_id = r.category_id AND o.action_date BETWEEN r.action_date - 6 AND r.action_date) AS week_clicks
FROM ranked r
WHERE ranking <= 10
