-- with: codesets
WITH firsts AS (
    SELECT c.codeset, r.patid, r.read_code, min(r.entry_date) AS first_date
    FROM records r JOIN codesets c ON c.code = r.read_code
    WHERE r.entry_date IS NOT NULL
    GROUP BY c.codeset, r.patid, r.read_code
),
hits AS (
    SELECT codeset, patid, count(*) AS n FROM firsts
    WHERE first_date > DATE '2020-02-01' AND first_date <= DATE '2020-05-01'
    GROUP BY codeset, patid
)
SELECT h.codeset, p.gpcode, CAST(sum(h.n) AS BIGINT) AS events, count(*) AS patients
FROM hits h JOIN patients p ON p.patid = h.patid
GROUP BY h.codeset, p.gpcode
