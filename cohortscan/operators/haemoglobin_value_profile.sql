-- with: codesets
WITH b AS (
    SELECT patid,
           CASE WHEN code_value IS NULL THEN 'null' WHEN code_value <= 0 THEN 'le_0'
                WHEN code_value < 10 THEN 'low_0_10' WHEN code_value <= 20 THEN 'mid_10_20'
                WHEN code_value < 100 THEN 'low_20_100' ELSE 'ge_100' END AS bucket
    FROM records WHERE read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
)
SELECT k.bucket, CAST(count(b.patid) AS BIGINT) AS rows, CAST(count(DISTINCT b.patid) AS BIGINT) AS patients
FROM (VALUES ('null'), ('le_0'), ('low_0_10'), ('mid_10_20'), ('low_20_100'), ('ge_100')) k(bucket)
LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
