WITH judged AS (
    SELECT DISTINCT userid, sessionid, iteminsession, ts,
           CASE WHEN ts IS NULL THEN 'missing' WHEN instant::DATE > log_day THEN 'ahead'
                WHEN log_day - instant::DATE > 365 THEN 'reset' END AS fault
    FROM events
)
SELECT suspect.*, (min(other.ts) + max(other.ts)) >> 1 AS proposed_ts
FROM judged AS suspect
LEFT JOIN (SELECT *, iteminsession::BIGINT + unnest([-1, 1]) AS beside FROM judged WHERE fault IS NULL) AS other
    ON other.userid = suspect.userid AND other.sessionid = suspect.sessionid AND other.beside = suspect.iteminsession
WHERE suspect.fault IS NOT NULL
GROUP BY ALL
