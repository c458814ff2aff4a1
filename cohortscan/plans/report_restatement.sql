-- with: codesets
WITH hits_now AS (
    SELECT r.patid FROM records r
    WHERE r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND ((r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
           OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
),
hits_as_of AS (
    SELECT r.patid FROM records r
    WHERE r.loaded_at < TIMESTAMP '2020-05-02 00:00:00'
      AND r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND ((r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
           OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
),
report_now AS (
    SELECT e.gpcode, e.n AS events, coalesce(b.n, 0) AS patients
    FROM (SELECT p.gpcode, count(*) AS n FROM hits_now h JOIN patients p ON p.patid = h.patid GROUP BY p.gpcode) e
    LEFT JOIN (SELECT p.gpcode, count(*) AS n FROM patients p WHERE p.patid IN (SELECT patid FROM hits_now) GROUP BY p.gpcode) b
      ON b.gpcode = e.gpcode
    JOIN practice_details d ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(e.gpcode)))
),
report_as_of AS (
    SELECT e.gpcode, e.n AS events, coalesce(b.n, 0) AS patients
    FROM (SELECT p.gpcode, count(*) AS n FROM hits_as_of h JOIN patients p ON p.patid = h.patid GROUP BY p.gpcode) e
    LEFT JOIN (SELECT p.gpcode, count(*) AS n FROM patients p WHERE p.patid IN (SELECT patid FROM hits_as_of) GROUP BY p.gpcode) b
      ON b.gpcode = e.gpcode
    JOIN practice_details d ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(e.gpcode)))
),
a AS (SELECT gpcode, max(events) AS events, max(patients) AS patients FROM report_as_of GROUP BY gpcode),
n AS (SELECT gpcode, max(events) AS events, max(patients) AS patients FROM report_now GROUP BY gpcode)
SELECT coalesce(a.gpcode, n.gpcode) AS gpcode,
       CAST(coalesce(a.events, 0) AS BIGINT) AS events_as_of, CAST(coalesce(n.events, 0) AS BIGINT) AS events_now,
       CAST(coalesce(a.patients, 0) AS BIGINT) AS patients_as_of, CAST(coalesce(n.patients, 0) AS BIGINT) AS patients_now,
       coalesce(a.events, 0) <> coalesce(n.events, 0) OR coalesce(a.patients, 0) <> coalesce(n.patients, 0) AS changed
FROM a FULL JOIN n ON a.gpcode = n.gpcode
