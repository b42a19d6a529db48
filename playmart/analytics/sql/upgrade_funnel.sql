WITH listened AS (
    SELECT userid AS id, min(ts) AS step_1
    FROM plays WHERE level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
offered AS (
    SELECT *, (SELECT min(ts) FROM events WHERE userid = id AND page = 'Upgrade' AND ts >= step_1) AS step_2
    FROM listened
),
confirmed AS (
    SELECT *, (SELECT min(ts) FROM events WHERE userid = id AND page = 'ConfirmUpgrade' AND ts >= step_2) AS step_3
    FROM offered
)
SELECT date_trunc('month', epoch_ms(step_1))::DATE AS month_start, count(*) AS n_listened,
       count(step_2) AS n_saw_offer, count(step_3) AS n_upgraded, avg(step_3 - step_1) / 86400000 AS mean_days
FROM confirmed GROUP BY ALL
