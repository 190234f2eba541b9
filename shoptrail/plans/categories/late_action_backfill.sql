-- uses: daily_category_counts
SELECT *, action_date IN (SELECT action_time::DATE FROM valid_actions
                          WHERE filed_date = (SELECT max(filed_date) FROM valid_actions)) AS rewritten
FROM daily_category_counts
