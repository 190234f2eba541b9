-- uses: page_sequence
WITH counted AS (
    SELECT action_time::DATE AS action_date, step, count(*) FILTER (page_id = step) AS visits,
           count(*) FILTER (page_id = step AND second_page = step + 1) AS transition_count
    FROM (SELECT *, unnest(range(1, 7)) AS step FROM page_sequence)
    GROUP BY 1, 2
)
SELECT action_date, step::INT AS step, step AS from_page, step + 1 AS to_page, transition_count,
       coalesce(lag(transition_count) OVER (PARTITION BY action_date ORDER BY step), visits) AS base_count,
       transition_count / nullif(base_count, 0) AS convert_rate
FROM counted
