-- uses: session_summary, paying_session_ids
WITH described AS (
    SELECT user_id, visit_length, step_length, session_id IN (FROM paying_session_ids) AS paid,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under_20' WHEN age > 50 THEN 'over_50' ELSE '20_50' END AS band,
           coalesce(sex, 'unknown') AS gender, coalesce(professional, 'unknown') AS occupation
    FROM session_summary JOIN user_info USING (user_id)
)
SELECT grouping(band, gender, occupation)::INT AS totalled, coalesce(band, 'all') AS age_band,
       coalesce(gender, 'all') AS sex, coalesce(occupation, 'all') AS professional,
       count(*) AS session_count, count(DISTINCT user_id) AS user_count, count(*) FILTER (paid) AS paying_sessions,
       sum(visit_length) / count(*) AS mean_visit_length, sum(step_length) / count(*) AS mean_step_length
FROM described
GROUP BY CUBE (band, gender, occupation)
HAVING count(*) > 0
