-- uses: session_distribution, sample_quotas, top_categories, top_sessions_per_category
SELECT 'session_stat' AS report, 'all' AS item, name AS metric, value::DOUBLE AS figure
FROM (UNPIVOT session_distribution ON COLUMNS(*))
UNION ALL
SELECT 'session_random_extract', printf('%s %02d', start_date::TEXT, start_hour), 'sessions', quota
FROM sample_quotas WHERE quota > 0
UNION ALL
SELECT 'top10_category', category_id::TEXT, name, value FROM (UNPIVOT top_categories ON click_count, order_count, pay_count)
UNION ALL
SELECT 'top10_session', category_id || ':' || session_id, 'click_count', click_count FROM top_sessions_per_category
