-- uses: valid_actions
WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(order_product_ids) AS products
    FROM valid_actions WHERE len(order_product_ids) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders FROM (SELECT basket, unnest(products) AS product FROM baskets)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS basket_count,
       count(*) / a.holders AS confidence_ab, count(*) / b.holders AS confidence_ba,
       count(*) * (SELECT count(*) FROM baskets) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.holders, b.holders
HAVING count(*) >= 2
