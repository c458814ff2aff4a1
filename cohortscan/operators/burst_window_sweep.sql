-- with: consultation
WITH grid AS (
    SELECT w, k FROM (VALUES (3), (7), (14), (28)) ws(w), range(2, 8) ks(k) WHERE k <= w
),
counts AS (
    SELECT g.w, g.k, d.patid, d.entry_date,
           (SELECT count(*) FROM consult_days e
             WHERE e.patid = d.patid AND e.entry_date <= d.entry_date AND e.entry_date >= d.entry_date - (g.w - 1)) AS n
    FROM grid g, consult_days d
)
SELECT CAST(g.w AS INTEGER) AS window_days, CAST(g.k AS INTEGER) AS level,
       CAST(count(c.patid) AS BIGINT) AS events, CAST(count(DISTINCT c.patid) AS BIGINT) AS patients
FROM grid g LEFT JOIN counts c ON c.w = g.w AND c.k = g.k AND c.n >= g.k
GROUP BY g.w, g.k
