-- uses: page_sequence
WITH RECURSIVE progress AS (
    SELECT DISTINCT session_id, 0 AS stage, 0::BIGINT AS reached_at FROM page_sequence
    UNION ALL
    SELECT session_id, stage + 1, min(place) FROM progress JOIN page_sequence USING (session_id)
    WHERE page_id = stage + 1 AND place > reached_at AND stage < 7
    GROUP BY session_id, stage
), counted AS (
    SELECT page_id, count(session_id) AS session_count
    FROM range(1, 8) AS flow(page_id) LEFT JOIN progress ON stage = page_id
    GROUP BY page_id
)
SELECT page_id::INT AS stage, page_id, session_count,
       session_count / nullif(lag(session_count) OVER (ORDER BY page_id), 0) AS stage_rate,
       session_count / nullif(first_value(session_count) OVER (ORDER BY page_id), 0) AS overall_rate
FROM counted
