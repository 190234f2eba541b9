-- uses: valid_actions
WITH spans AS (
    SELECT date_trunc('minute', min(action_time)) AS first_minute, date_trunc('minute', max(action_time)) AS last_minute
    FROM valid_actions
    GROUP BY session_id
), minutes AS (
    SELECT first_minute AS minute_start FROM spans UNION SELECT last_minute FROM spans
)
SELECT minute_start, count(*) FILTER (first_minute = minute_start) AS started_sessions,
       count(*) FILTER (last_minute = minute_start) AS ended_sessions, count(*) AS open_sessions
FROM minutes JOIN spans ON minute_start BETWEEN first_minute AND last_minute
GROUP BY minute_start
