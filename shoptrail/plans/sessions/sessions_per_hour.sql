-- uses: sessions_with_users
SELECT DISTINCT start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
       count(*) OVER (PARTITION BY date_trunc('hour', start_time)) AS hour_sessions,
       count(*) OVER (PARTITION BY start_time::DATE) AS day_sessions
FROM sessions_with_users
