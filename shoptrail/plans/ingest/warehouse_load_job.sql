WITH figures AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM user_visit_action) ON COLUMNS(*))
    UNION ALL
    SELECT 'user_info', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM user_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_info', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM product_info) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM figures
