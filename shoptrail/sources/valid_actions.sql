-- uses: checked_actions
SELECT real_date AS filed_date, user_id, session_id, page_id, real_time AS action_time,
       nullif(search_keyword, '') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id,
       nullif(click_product_id, -1) AS click_product_id,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(order_category_ids, ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS order_category_ids,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(order_product_ids, ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS order_product_ids,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(pay_category_ids, ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS pay_category_ids,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(pay_product_ids, ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS pay_product_ids,
       city_id
FROM checked_actions
WHERE session_id <> '' AND real_date IS NOT NULL AND real_time IS NOT NULL
