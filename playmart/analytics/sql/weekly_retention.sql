WITH members AS (
    SELECT userid, date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM events WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY userid
)
SELECT cohort_week, ((instant::DATE - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT userid) AS n_active,
       cohort_size, n_active / cohort_size AS retention
FROM members JOIN events USING (userid)
WHERE instant >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
