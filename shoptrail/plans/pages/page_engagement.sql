-- uses: page_sequence
SELECT page_id, count(*) AS view_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (place = 1) AS entry_count, count(*) FILTER (next_time IS NULL) AS exit_count,
       count(*) FILTER (place = 1 AND next_time IS NULL) AS bounce_count,
       sum(date_diff('second', action_time, next_time)) / count(next_time) AS mean_dwell_seconds
FROM page_sequence
GROUP BY page_id
