-- uses: valid_actions
SELECT DISTINCT session_id FROM valid_actions WHERE len(pay_product_ids) > 0
