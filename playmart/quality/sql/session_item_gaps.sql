SELECT sessionid, previous + 1 AS first_missing, iteminsession - 1 AS last_missing,
       iteminsession - 1 - previous AS n_missing
FROM (
    SELECT sessionid, iteminsession,
           lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) AS previous
    FROM events WHERE sessionid IS NOT NULL AND iteminsession >= 0
)
WHERE n_missing > 0
