-- uses: category_mentions
SELECT * EXCLUDE (filed_date) FROM category_mentions
