-- with: codesets
, firsts AS (
    SELECT patid, read_code, min(entry_date) AS day, read_code IN (SELECT code FROM codesets WHERE codeset = 'DrugAllergy') AS is_allergy
    FROM records WHERE entry_date IS NOT NULL AND read_code IS NOT NULL GROUP BY patid, read_code
),
allergies AS (SELECT patid, min(day) AS event FROM firsts WHERE is_allergy GROUP BY patid),
own AS (
    SELECT f.read_code, count(*) FILTER (WHERE a.event - f.day BETWEEN 1 AND 90) AS before, count(*) FILTER (WHERE f.day - a.event BETWEEN 1 AND 90) AS after
    FROM firsts f JOIN allergies a USING (patid) WHERE NOT f.is_allergy GROUP BY f.read_code
),
pairs AS (
    SELECT f.read_code, count(*) FILTER (WHERE a.event - f.day BETWEEN 1 AND 90) AS before, count(*) FILTER (WHERE f.day - a.event BETWEEN 1 AND 90) AS after
    FROM firsts f, allergies a WHERE NOT f.is_allergy GROUP BY f.read_code
)
SELECT o.read_code, o.before AS patients_before, o.after AS patients_after, o.before / NULLIF(o.after, 0) AS ratio,
       p.before / NULLIF(p.after, 0) AS expected_ratio, (o.before / NULLIF(o.after, 0)) / NULLIF(p.before / NULLIF(p.after, 0), 0) AS adjusted_ratio
FROM own o JOIN pairs p USING (read_code) WHERE o.before > 0 OR o.after > 0
