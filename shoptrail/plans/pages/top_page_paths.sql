-- uses: page_sequence, paying_session_ids
WITH paths AS (
    SELECT concat_ws(',', page_id, second_page, third_page, fourth_page) AS page_path,
           count(DISTINCT s.session_id) AS session_count, count(*) AS occurrence_count,
           count(DISTINCT p.session_id) AS paying_sessions
    FROM page_sequence s LEFT JOIN paying_session_ids p ON p.session_id = s.session_id
    WHERE fourth_page IS NOT NULL
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY session_count DESC, occurrence_count DESC, page_path)::INT AS ranking, *
FROM paths
QUALIFY ranking <= 100
