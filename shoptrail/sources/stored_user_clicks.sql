SELECT try_strptime(date, '%Y%m%d')::DATE AS click_date, user_id, ad_id, click_count
FROM ad_user_click_count
WHERE regexp_full_match(date, '[0-9]{8}') AND click_date IS NOT NULL
