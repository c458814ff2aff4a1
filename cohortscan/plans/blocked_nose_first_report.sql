-- with: codesets
WITH hits AS (
    SELECT DISTINCT r.patid, r.read_code, r.entry_date
    FROM records r
    WHERE r.read_code IN (SELECT code FROM codesets WHERE codeset = 'BlockedNose')
      AND r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND NOT EXISTS (SELECT 1 FROM records e
                      WHERE e.patid = r.patid AND e.read_code = r.read_code AND e.entry_date < r.entry_date)
),
ev AS (SELECT p.gpcode, count(*) AS n FROM hits h JOIN patients p ON p.patid = h.patid GROUP BY p.gpcode),
pa AS (SELECT p.gpcode, count(*) AS n FROM patients p WHERE p.patid IN (SELECT patid FROM hits) GROUP BY p.gpcode)
SELECT d.ehr, e.gpcode, d.practice_name, s.practice_list_size,
       CAST(e.n AS BIGINT) AS events, CAST(coalesce(b.n, 0) AS BIGINT) AS patients
FROM practice_details d
JOIN ev e ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(e.gpcode)))
LEFT JOIN pa b ON b.gpcode = e.gpcode
LEFT JOIN practice_list_sizes s ON s.practice_id = d.practice_id
ORDER BY d.practice_id, e.gpcode
