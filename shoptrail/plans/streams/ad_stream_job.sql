-- uses: screened_clicks
WITH counts AS (
    SELECT click_date, province, city, ad_id, count(*) AS click_count FROM screened_clicks WHERE accepted GROUP BY ALL
), ranked AS (
    SELECT click_date, province, ad_id,
           row_number() OVER (PARTITION BY click_date, province ORDER BY sum(click_count) DESC, ad_id) <= 3 AS in_top3
    FROM counts
    GROUP BY click_date, province, ad_id
)
SELECT * FROM counts JOIN ranked USING (click_date, province, ad_id)
