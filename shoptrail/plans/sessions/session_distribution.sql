-- uses: monthly_cohort
-- Shares are taken to whole percents in integers, halves going up.
SELECT count(*) AS session_count,
       (200 * count(*) FILTER (visit_length BETWEEN 1 AND 3) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_1s_3s_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 4 AND 6) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_4s_6s_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 7 AND 9) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_7s_9s_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 10 AND 30) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_10s_30s_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 31 AND 60) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_30s_60s_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 61 AND 180) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_1m_3m_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 181 AND 600) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_3m_10m_ratio,
       (200 * count(*) FILTER (visit_length BETWEEN 601 AND 1800) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_10m_30m_ratio,
       (200 * count(*) FILTER (visit_length > 1800) + count(*)) // greatest(2 * count(*), 1) / 100
           AS visit_length_30m_ratio,
       (200 * count(*) FILTER (step_length BETWEEN 1 AND 3) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_1_3_ratio,
       (200 * count(*) FILTER (step_length BETWEEN 4 AND 6) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_4_6_ratio,
       (200 * count(*) FILTER (step_length BETWEEN 7 AND 9) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_7_9_ratio,
       (200 * count(*) FILTER (step_length BETWEEN 10 AND 30) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_10_30_ratio,
       (200 * count(*) FILTER (step_length BETWEEN 31 AND 60) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_30_60_ratio,
       (200 * count(*) FILTER (step_length > 60) + count(*)) // greatest(2 * count(*), 1) / 100
           AS step_length_60_ratio
FROM monthly_cohort
