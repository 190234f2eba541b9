-- uses: valid_actions
WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS sessions
    FROM (SELECT DISTINCT click_product_id AS product, session_id FROM valid_actions WHERE click_product_id IS NOT NULL)
    QUALIFY sessions >= 10
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.product < b.product
GROUP BY a.product, b.product, a.sessions, b.sessions
HAVING similarity >= 0.25
