-- with: consultation
WITH d AS (SELECT DISTINCT patid, entry_date FROM consult_rows WHERE entry_date IS NOT NULL),
g AS (
    SELECT patid, entry_date,
           CASE WHEN entry_date - lag(entry_date) OVER (PARTITION BY patid ORDER BY entry_date) <= 6 THEN 0 ELSE 1 END AS s
    FROM d
),
e AS (SELECT patid, entry_date, sum(s) OVER (PARTITION BY patid ORDER BY entry_date) AS ep FROM g)
SELECT patid, min(entry_date) AS episode_start, max(entry_date) AS episode_end, CAST(count(*) AS BIGINT) AS days
FROM e GROUP BY patid, ep
