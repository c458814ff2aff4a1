-- with: codesets, consultation, low_hb, reports
, burst AS (SELECT patid, count(*) AS n FROM trail_days WHERE n >= 3 GROUP BY patid),
low_rows AS (
    SELECT r.* FROM records r
    WHERE r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND ((r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
           OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
),
low_distinct AS (SELECT patid, count(*) AS n FROM (SELECT DISTINCT patid, entry_date, read_code, rubric, code_value FROM low_rows) GROUP BY patid),
merged AS (
    SELECT patid, count(*) AS n FROM (
        SELECT patid, CASE WHEN length(read_code) = 7 AND suffix(read_code, '00') THEN substr(read_code, 1, 5) ELSE read_code END AS code,
               min(entry_date) AS first_date
        FROM records WHERE read_code IN (SELECT code FROM codesets WHERE codeset = 'DrugAllergy') AND entry_date IS NOT NULL
        GROUP BY 1, 2)
    WHERE first_date > DATE '2020-02-01' AND first_date <= DATE '2020-05-01' GROUP BY patid
),
counts AS (
    SELECT 'repeat_consultations' AS rule, patid, n AS hits, n AS dr, n AS mc, n AS clean FROM burst
    UNION ALL SELECT 'new_drug_allergy', patid, hits, hits, coalesce(n, 0), coalesce(n, 0)
              FROM (SELECT patid, count(*) AS hits FROM allergy_hits GROUP BY patid) LEFT JOIN merged USING (patid)
    UNION ALL SELECT 'low_haemoglobin', patid, hits, n, hits, n
              FROM (SELECT patid, count(*) AS hits FROM low_rows GROUP BY patid) JOIN low_distinct USING (patid)
),
all_rows AS (SELECT c.*, p.gpcode FROM counts c JOIN patients p USING (patid) WHERE p.gpcode IS NOT NULL),
single_rows AS (SELECT DISTINCT * FROM all_rows),
per_patient AS (SELECT rule, gpcode, patid, sum(hits) AS e FROM all_rows GROUP BY ALL)
SELECT a.rule, a.gpcode, CAST(sum(hits) AS BIGINT) AS events, CAST(sum(dr) AS BIGINT) AS distinct_records,
       CAST((SELECT sum(s.hits) FROM single_rows s WHERE s.rule = a.rule AND s.gpcode = a.gpcode) AS BIGINT) AS distinct_registrations,
       CAST(sum(mc) AS BIGINT) AS merged_codes,
       CAST((SELECT sum(s.clean) FROM single_rows s WHERE s.rule = a.rule AND s.gpcode = a.gpcode) AS BIGINT) AS clean_events,
       CAST(sum(hits) - (SELECT max(e) FROM per_patient q WHERE q.rule = a.rule AND q.gpcode = a.gpcode) AS BIGINT) AS without_top_patient
FROM all_rows a GROUP BY a.rule, a.gpcode
