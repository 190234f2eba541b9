-- uses: session_summary, session_buckets
SELECT start_time::DATE AS start_date, measure, bucket,
       count(*) FILTER (amount BETWEEN low AND high) AS session_count, count(*) AS day_sessions
FROM (UNPIVOT session_summary ON visit_length, step_length INTO NAME measure VALUE amount)
JOIN session_buckets USING (measure)
GROUP BY 1, 2, 3
