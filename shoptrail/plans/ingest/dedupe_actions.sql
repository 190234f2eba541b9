-- uses: checked_actions
SELECT real_date AS filed_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept,
       count(DISTINCT session_id) FILTER (copies > 1) AS sessions_affected, max(copies) AS most_copies
FROM (SELECT *, count(*) AS copies FROM checked_actions GROUP BY ALL)
WHERE session_id <> '' AND real_date IS NOT NULL AND real_time IS NOT NULL
GROUP BY ALL
