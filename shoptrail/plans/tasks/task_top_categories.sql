-- uses: task_cohorts, category_mentions
WITH totals AS (
    SELECT task_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_mentions JOIN task_cohorts USING (session_id)
    WHERE filed_date BETWEEN start_date AND end_date
    GROUP BY task_id, category_id
)
SELECT task_id,
       row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS ranking,
       category_id, click_count, order_count, pay_count
FROM totals
QUALIFY ranking <= 10
