WITH objects AS (
    SELECT dataset, object FROM raw_records WHERE object IS NOT NULL
),
mentions AS (
    SELECT dataset, member.key AS json_key, member.type FROM objects, json_each(object) AS member
    UNION ALL
    SELECT dataset, json_key, NULL FROM staging_columns
),
counts AS (
    SELECT dataset, json_key, count(type) AS n_present, count(*) FILTER (type = 'NULL') AS n_null
    FROM mentions GROUP BY ALL
)
SELECT dataset, json_key,
       CASE
           WHEN json_key IN (SELECT json_key FROM staging_columns WHERE dataset = counts.dataset) THEN 'expected'
           WHEN strlen(json_key) = length(json_key)
               AND lower(json_key) IN (SELECT lower(json_key) FROM staging_columns WHERE dataset = counts.dataset)
               THEN 'case_variant'
           ELSE 'unknown'
       END AS kind,
       n_present, n_null, (SELECT count(*) FROM objects WHERE dataset = counts.dataset) - n_present AS n_missing
FROM counts
