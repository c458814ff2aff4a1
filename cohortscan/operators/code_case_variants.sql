-- with: codesets
WITH per_code AS (
    SELECT read_code, count(*) AS rows, count(DISTINCT patid) AS patients
    FROM records WHERE read_code IS NOT NULL GROUP BY read_code
)
SELECT r.read_code, c.codeset, c.code AS set_code, r.rows, r.patients
FROM per_code r JOIN codesets c ON lower(c.code) = lower(r.read_code) AND c.code <> r.read_code
WHERE NOT EXISTS (SELECT 1 FROM codesets x WHERE x.codeset = c.codeset AND x.code = r.read_code)
