burst_counts AS (
    SELECT p.gpcode,
           sum(h_3) AS e3, count(*) FILTER (WHERE h_3 > 0) AS p3,
           sum(h_4) AS e4, count(*) FILTER (WHERE h_4 > 0) AS p4,
           sum(h_5) AS e5, count(*) FILTER (WHERE h_5 > 0) AS p5,
           sum(h_6) AS e6, count(*) FILTER (WHERE h_6 > 0) AS p6,
           sum(h_7) AS e7, count(*) FILTER (WHERE h_7 > 0) AS p7
    FROM levels l JOIN patients p ON p.patid = l.patid
    WHERE p.gpcode IS NOT NULL
    GROUP BY p.gpcode
    HAVING sum(h_3) > 0
),
burst_report AS (
    SELECT d.ehr, c.gpcode, d.practice_name, s.practice_list_size,
           CAST(e3 AS BIGINT) AS events_3, CAST(p3 AS BIGINT) AS patients_3,
           CAST(e4 AS BIGINT) AS events_4, CAST(p4 AS BIGINT) AS patients_4,
           CAST(e5 AS BIGINT) AS events_5, CAST(p5 AS BIGINT) AS patients_5,
           CAST(e6 AS BIGINT) AS events_6, CAST(p6 AS BIGINT) AS patients_6,
           CAST(e7 AS BIGINT) AS events_7, CAST(p7 AS BIGINT) AS patients_7
    FROM burst_counts c
    JOIN practice_details d ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
    JOIN practice_list_sizes s ON rtrim(strip_accents(lower(s.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
),
allergy_hits AS (
    SELECT DISTINCT r.patid, r.read_code, r.entry_date AS first_date
    FROM records r
    WHERE r.read_code IN (SELECT code FROM codesets WHERE codeset = 'DrugAllergy')
      AND r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND NOT EXISTS (SELECT 1 FROM records e
                      WHERE e.patid = r.patid AND e.read_code = r.read_code AND e.entry_date < r.entry_date)
),
patient_hits AS (
    SELECT 'allergy' AS kind, patid, count(*) AS hits FROM allergy_hits GROUP BY patid
    UNION ALL
    SELECT 'haemoglobin', patid, count(*) FROM low_hb_hits GROUP BY patid
),
practice_totals AS (
    SELECT kind, gpcode, rtrim(strip_accents(lower(gpcode))) AS folded,
           CAST(sum(hits) AS BIGINT) AS events, count(*) AS patients
    FROM patient_hits JOIN patients USING (patid)
    GROUP BY kind, gpcode
),
practices AS (
    SELECT practice_id AS details_id, ehr, practice_name, practice_list_size,
           rtrim(strip_accents(lower(practice_id))) AS folded
    FROM practice_details LEFT JOIN practice_list_sizes USING (practice_id)
),
single_reports AS (
    SELECT kind, ehr, gpcode, practice_name, practice_list_size, events, patients, details_id
    FROM practice_totals JOIN practices USING (folded)
),
allergy_report AS (SELECT * EXCLUDE (kind) FROM single_reports WHERE kind = 'allergy'),
low_hb_report AS (SELECT * EXCLUDE (kind) FROM single_reports WHERE kind = 'haemoglobin'),
suite AS (
    SELECT 'repeat_consultations' AS rule, DATE '2020-05-01' AS report_date, ehr, gpcode, practice_name,
           practice_list_size, CAST(l.level AS INTEGER) AS level,
           CASE l.level WHEN 3 THEN events_3 WHEN 4 THEN events_4 WHEN 5 THEN events_5 WHEN 6 THEN events_6 ELSE events_7 END AS events,
           CASE l.level WHEN 3 THEN patients_3 WHEN 4 THEN patients_4 WHEN 5 THEN patients_5 WHEN 6 THEN patients_6 ELSE patients_7 END AS patients
    FROM burst_report, (VALUES (3), (4), (5), (6), (7)) l(level)
    UNION ALL
    SELECT 'new_drug_allergy', DATE '2020-05-01', ehr, gpcode, practice_name, practice_list_size,
           CAST(NULL AS INTEGER), events, patients FROM allergy_report
    UNION ALL
    SELECT 'low_haemoglobin', DATE '2020-05-01', ehr, gpcode, practice_name, practice_list_size,
           CAST(NULL AS INTEGER), events, patients FROM low_hb_report
)
