-- uses: top_categories, cohort_actions
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM cohort_actions
WHERE click_category_id IN (SELECT category_id FROM top_categories)
GROUP BY ALL
