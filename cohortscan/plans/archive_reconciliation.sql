-- with: codesets, extracts, consultation
, archive AS (
    SELECT path, report_date, headers, lines, regexp_extract(path, 'trigger-([0-9]+)[^/]*$', 1) AS number,
           CAST(date_trunc('month', report_date) - INTERVAL 3 MONTH + INTERVAL (day(report_date) - 1) DAY AS DATE) AS start
    FROM extract_meta WHERE report_date IS NOT NULL
),
asked AS (SELECT DISTINCT number, report_date, start FROM archive WHERE number IN ('001', '003', '006', '008')),
archive_bdays AS (
    SELECT DISTINCT a.report_date, c.patid, c.entry_date
    FROM consult_rows c JOIN asked a ON a.number = '001' AND c.entry_date > a.start AND c.entry_date <= a.report_date
),
firsts AS (
    SELECT c.codeset, r.patid, r.read_code, min(r.entry_date) AS first_date
    FROM records r JOIN codesets c ON c.code = r.read_code AND c.codeset IN ('DrugAllergy', 'BlockedNose')
    GROUP BY ALL
),
hits AS (
    SELECT '001' AS number, d.report_date, d.patid
    FROM archive_bdays d JOIN archive_bdays e
      ON e.report_date = d.report_date AND e.patid = d.patid AND e.entry_date BETWEEN d.entry_date - 6 AND d.entry_date
    GROUP BY d.report_date, d.patid, d.entry_date HAVING count(*) >= 3
    UNION ALL
    SELECT a.number, a.report_date, f.patid
    FROM asked a JOIN firsts f ON f.codeset = CASE a.number WHEN '003' THEN 'DrugAllergy' WHEN '008' THEN 'BlockedNose' END
     AND f.first_date > a.start AND f.first_date <= a.report_date
    UNION ALL
    SELECT a.number, a.report_date, r.patid
    FROM asked a JOIN records r ON a.number = '006' AND r.entry_date > a.start AND r.entry_date <= a.report_date
    WHERE (r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
           AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
       OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow')
),
per_patient AS (SELECT number, report_date, patid, count(*) AS n FROM hits GROUP BY ALL),
today AS (
    SELECT number, report_date, gpcode, CAST(sum(n) AS BIGINT) AS events, count(*) AS patients
    FROM per_patient JOIN patients p USING (patid)
    WHERE rtrim(strip_accents(lower(gpcode))) IN (SELECT rtrim(strip_accents(lower(practice_id))) FROM practice_details)
      AND (number <> '001' OR rtrim(strip_accents(lower(gpcode))) IN (SELECT rtrim(strip_accents(lower(practice_id))) FROM practice_list_sizes))
    GROUP BY ALL
),
rows AS (
    SELECT x.path, x.line_no, a.number, a.report_date, x.cells[2] AS practice_code, len(x.cells) = len(x.headers) AS fine,
           CASE WHEN fine AND regexp_full_match(trim(x.cells[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(x.cells[5]) AS BIGINT) END AS events,
           CASE WHEN fine AND regexp_full_match(trim(x.cells[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(x.cells[6]) AS BIGINT) END AS patients
    FROM extract_rows x JOIN archive a USING (path)
    WHERE len(x.cells) > 2 AND a.number IN ('001', '003', '006', '008')
)
SELECT r.path, r.line_no AS row_no, r.report_date, r.practice_code, r.events AS archived_events, t.events AS recomputed_events,
       r.patients AS archived_patients, t.patients AS recomputed_patients,
       CASE WHEN NOT r.fine THEN 'malformed' WHEN t.events IS NULL THEN 'archive_only'
            WHEN r.events = t.events AND r.patients = t.patients THEN 'equal' ELSE 'different' END AS status
FROM rows r LEFT JOIN today t ON t.number = r.number AND t.report_date = r.report_date AND t.gpcode = r.practice_code
UNION ALL
SELECT a.path, NULL, a.report_date, t.gpcode, NULL, t.events, NULL, t.patients, 'recomputed_only'
FROM archive a JOIN today t USING (number, report_date)
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.path = a.path AND r.practice_code = t.gpcode)
