SELECT try_strptime(date, '%Y-%m-%d')::DATE AS click_date, province, city, ad_id, click_count
FROM ad_stat
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND click_date IS NOT NULL
