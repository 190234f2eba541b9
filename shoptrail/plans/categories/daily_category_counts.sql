-- uses: category_mentions
SELECT action_time::DATE AS action_date, category_id, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM category_mentions
GROUP BY 1, 2
