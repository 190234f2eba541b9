-- uses: checked_actions, valid_clicks
WITH action_failures AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (real_date IS NULL) AS bad_date,
           count(*) FILTER (real_time IS NULL) AS bad_time,
           count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
           count(*) FILTER (user_id IS NULL) AS no_user,
           count(*) FILTER (len([
               item FOR item IN string_split(concat_ws(',', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids), ',')
               IF NOT regexp_full_match(trim(item, ' '), '[0-9]{0,18}')]) > 0) AS bad_list_item,
           count(*) FILTER (real_date > real_time::DATE) AS late
    FROM checked_actions
)
SELECT 'user_visit_action' AS table_name, name AS check_name, total_rows, value AS failed_rows
FROM (UNPIVOT action_failures ON COLUMNS(* EXCLUDE (total_rows)))
UNION ALL
SELECT 'ad_click_log', 'bad_line', count(*), count(*) - (SELECT count(*) FROM valid_clicks) FROM ad_click_log
UNION ALL
SELECT 'product_info', 'bad_json', count(*),
       count(*) FILTER (CASE WHEN json_valid(extend_info) THEN json_type(extend_info) <> 'OBJECT' ELSE true END)
FROM product_info
UNION ALL
SELECT 'user_info', 'no_age', count(*), count(*) FILTER (age IS NULL OR age < 0) FROM user_info
