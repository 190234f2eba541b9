-- uses: valid_actions
SELECT * FROM valid_actions WHERE filed_date BETWEEN '2018-06-01' AND '2018-06-30'
