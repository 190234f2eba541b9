-- uses: category_mentions, monthly_cohort
WITH totals AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_mentions SEMI JOIN monthly_cohort USING (session_id)
    WHERE filed_date BETWEEN '2018-06-01' AND '2018-06-30'
    GROUP BY category_id
)
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS ranking, *
FROM totals
QUALIFY ranking <= 10
