WITH l AS (
    SELECT CAST(loaded_at AS DATE) - entry_date AS lag FROM records WHERE entry_date IS NOT NULL
),
b AS (
    SELECT lag, CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag <= 2 THEN '1-2'
                     WHEN lag <= 7 THEN '3-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90'
                     WHEN lag <= 365 THEN '91-365' ELSE 'over_365' END AS bucket
    FROM l
)
SELECT k.bucket, CAST(count(b.lag) AS BIGINT) AS rows, CAST(max(b.lag) AS INTEGER) AS max_lag
FROM (VALUES ('negative'), ('0'), ('1-2'), ('3-7'), ('8-30'), ('31-90'), ('91-365'), ('over_365')) k(bucket)
LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
