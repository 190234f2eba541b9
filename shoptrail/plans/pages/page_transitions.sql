-- uses: page_sequence
SELECT page_id AS from_page, second_page AS to_page, count(*) AS transition_count,
       count(DISTINCT session_id) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS from_share
FROM page_sequence
WHERE second_page IS NOT NULL
GROUP BY page_id, second_page
