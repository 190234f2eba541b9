-- uses: page_sequence
WITH counted AS (
    SELECT step, count(*) FILTER (second_page = step + 1) AS transition_count, count(page_id) AS visits
    FROM range(1, 7) AS steps(step) LEFT JOIN page_sequence ON page_id = step
    GROUP BY step
)
SELECT step::INT AS step, step AS from_page, step + 1 AS to_page, transition_count,
       transition_count / nullif(coalesce(lag(transition_count) OVER (ORDER BY step), visits), 0) AS convert_rate
FROM counted
