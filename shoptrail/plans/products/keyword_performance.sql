-- uses: valid_actions
WITH typed AS (
    SELECT *, nullif(translate(regexp_replace(trim(search_keyword, ' '), ' +', ' ', 'g'),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS keyword
    FROM valid_actions
), last_searches AS (
    SELECT session_id, action_time, max(keyword) AS keyword FROM typed WHERE keyword IS NOT NULL GROUP BY ALL
), credits AS (
    SELECT s.keyword, count(click_product_id) AS product_clicks, count(*) FILTER (len(pay_product_ids) > 0) AS payments
    FROM typed a ASOF JOIN last_searches s ON a.session_id = s.session_id AND a.action_time >= s.action_time
    GROUP BY s.keyword
)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       coalesce(product_clicks, 0) AS product_clicks, coalesce(payments, 0) AS payments
FROM typed LEFT JOIN credits USING (keyword)
WHERE keyword IS NOT NULL
GROUP BY ALL
