-- uses: valid_actions
SELECT source, target, count(*) AS weight
FROM (SELECT click_product_id AS source,
             lead(click_product_id) OVER (PARTITION BY session_id ORDER BY action_time, click_product_id) AS target
      FROM valid_actions WHERE click_product_id IS NOT NULL)
WHERE source <> target
GROUP BY ALL
