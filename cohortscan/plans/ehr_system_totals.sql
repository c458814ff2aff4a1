-- with: codesets, consultation, low_hb, reports
SELECT rule, ehr, false AS is_total, count(*) AS practices, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(patients) AS BIGINT) AS patients
FROM suite WHERE level IS NULL OR level = 3 GROUP BY rule, ehr
UNION ALL
SELECT rule, NULL, true, count(*), CAST(sum(events) AS BIGINT), CAST(sum(patients) AS BIGINT)
FROM suite WHERE level IS NULL OR level = 3 GROUP BY rule
