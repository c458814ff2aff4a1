-- with: codesets, backfill
, rows AS (
    SELECT r.patid, r.entry_date FROM records r
    WHERE r.entry_date IS NOT NULL
      AND ((r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
           OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
),
hits AS (
    SELECT p.report_date, r.patid FROM rows r JOIN report_periods p
      ON r.entry_date > p.start AND r.entry_date <= p.report_date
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
