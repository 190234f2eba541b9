-- uses: page_sequence
SELECT page_id::INT AS step, page_id AS from_page, page_id + 1 AS expected_page, second_page AS went_to,
       count(*) AS lost_count, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS lost_share
FROM page_sequence
WHERE page_id BETWEEN 1 AND 6 AND second_page IS DISTINCT FROM page_id + 1
GROUP BY page_id, second_page
