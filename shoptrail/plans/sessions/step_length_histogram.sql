-- uses: monthly_cohort, session_buckets
SELECT bucket, (SELECT count(*) FROM monthly_cohort WHERE step_length BETWEEN low AND high) AS session_count,
       (SELECT count(*) FROM monthly_cohort) AS all_sessions
FROM session_buckets
WHERE measure = 'step_length'
