SELECT task_id,
       try_strptime(given ->> 'startDate', '%Y-%m-%d')::DATE AS start_date,
       try_strptime(given ->> 'endDate', '%Y-%m-%d')::DATE AS end_date,
       try_cast(regexp_extract(given ->> 'startAge', '^-?[0-9]+$') AS BIGINT) AS start_age,
       try_cast(regexp_extract(given ->> 'endAge', '^-?[0-9]+$') AS BIGINT) AS end_age,
       [item FOR item IN string_split(coalesce(given ->> 'professionals', ''), ',') IF item <> ''] AS professionals,
       [item FOR item IN string_split(coalesce(given ->> 'cities', ''), ',') IF item <> ''] AS cities,
       nullif(given ->> 'sex', '') AS wanted_sex,
       [item FOR item IN string_split(coalesce(given ->> 'keywords', ''), ',') IF item <> ''] AS keywords,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(given ->> 'categoryIds', ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS category_ids,
       [trim(item)::BIGINT FOR item IN string_split(coalesce(given ->> 'targetPageFlow', ''), ',')
        IF regexp_full_match(item, ' *[0-9]{1,18} *')] AS page_flow
FROM (SELECT task_id, CASE WHEN json_valid(task_params) THEN task_params ELSE '{}' END AS given FROM report_task)
WHERE regexp_full_match(given ->> 'startDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date IS NOT NULL
  AND regexp_full_match(given ->> 'endDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND end_date IS NOT NULL
