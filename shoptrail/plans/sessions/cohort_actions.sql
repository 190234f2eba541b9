-- uses: monthly_cohort
SELECT session_id, c.user_id AS session_user_id, a.user_id, action_time, page_id, click_category_id, click_product_id
FROM monthly_actions a JOIN monthly_cohort c USING (session_id)
