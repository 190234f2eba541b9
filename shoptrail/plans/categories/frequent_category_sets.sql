-- uses: valid_actions
WITH RECURSIVE items AS (
    SELECT DISTINCT session_id, unnest(order_category_ids) AS item FROM valid_actions
), total AS (
    SELECT count(DISTINCT session_id) FROM items
), grown AS (
    SELECT session_id, [item] AS members FROM items
    UNION ALL
    SELECT session_id, list_append(members, item) FROM grown JOIN items USING (session_id)
    WHERE item > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, item) >= greatest(3, (FROM total) / 1000)
)
SELECT array_to_string(members, ',') AS category_ids, len(members)::INT AS set_size, count(*) AS basket_count,
       count(*) / (FROM total) AS support
FROM grown
WHERE len(members) > 1
GROUP BY members
