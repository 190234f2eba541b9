-- uses: sessions_per_hour
SELECT *, least(hour_sessions, day_budget * hour_sessions // day_sessions) AS quota
FROM (SELECT *, 1000 // count(DISTINCT start_date) OVER () AS day_budget FROM sessions_per_hour)
