-- with: codesets, backfill
, firsts AS (
    SELECT patid, read_code, min(entry_date) AS first_date FROM records
    WHERE entry_date IS NOT NULL AND read_code IN (SELECT code FROM codesets WHERE codeset = 'DrugAllergy')
    GROUP BY patid, read_code
),
hits AS (
    SELECT p.report_date, f.patid FROM firsts f JOIN report_periods p
      ON f.first_date > p.start AND f.first_date <= p.report_date
),
per_patient AS (SELECT report_date, patid, count(*) AS n FROM hits GROUP BY report_date, patid),
counts AS (
    SELECT h.report_date, p.gpcode, sum(h.n) AS events, count(*) AS patients
    FROM per_patient h JOIN patients p ON p.patid = h.patid
    WHERE p.gpcode IS NOT NULL GROUP BY h.report_date, p.gpcode
)
SELECT c.report_date, d.ehr, c.gpcode, d.practice_name, d.practice_list_size,
       CAST(c.events AS BIGINT) AS events, CAST(c.patients AS BIGINT) AS patients
FROM counts c
JOIN details_sizes d ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
