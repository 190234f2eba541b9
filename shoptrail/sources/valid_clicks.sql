SELECT message_id, arrival_time,
       epoch_ms(try_cast(fields[1] AS BIGINT)) AS click_time,
       click_time::DATE AS click_date,
       date_trunc('minute', click_time) AS minute_start,
       fields[2] AS province, fields[3] AS city,
       try_cast(fields[4] AS BIGINT) AS user_id, try_cast(fields[5] AS BIGINT) AS ad_id
FROM (SELECT *, string_split(log_line, ' ') AS fields FROM ad_click_log)
WHERE len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]{13}') AND fields[2] <> '' AND fields[3] <> ''
  AND regexp_full_match(fields[4], '[0-9]{1,18}') AND regexp_full_match(fields[5], '[0-9]{1,18}')
