-- uses: normalize_actions
SELECT * FROM normalize_actions WHERE filed_date BETWEEN '2018-06-01' AND '2018-06-30'
