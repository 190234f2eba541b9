-- The raw actions beside their date and time, which are null unless written exactly right.
SELECT *,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS real_date,
       CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 AND action_time >= '0001'
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS real_time
FROM user_visit_action
