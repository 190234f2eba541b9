-- uses: valid_clicks
SELECT * EXCLUDE (arrival_time) FROM valid_clicks
