WITH delivered AS (
    SELECT log_day, count(*) AS delivered_rows FROM events GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS log_day FROM delivered
),
days AS (
    SELECT log_day, coalesce(delivered_rows, 0) AS n_rows, (
        SELECT median(earlier.delivered_rows) FROM delivered AS earlier
        WHERE calendar.log_day - earlier.log_day IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM calendar LEFT JOIN delivered USING (log_day)
)
SELECT *,
       CASE
           WHEN n_rows = 0 THEN 'missing'
           WHEN usual_rows IS NULL THEN 'no_baseline'
           WHEN n_rows * 1.5 < usual_rows THEN 'low'
           WHEN n_rows > usual_rows * 1.5 THEN 'high'
           ELSE 'usual'
       END AS verdict
FROM days
