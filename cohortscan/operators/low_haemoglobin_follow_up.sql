-- with: codesets, consultation
, low_days AS (
    SELECT DISTINCT patid, entry_date FROM records
    WHERE entry_date IS NOT NULL
      AND ((read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((code_value > 0 AND code_value < 10) OR (code_value > 20 AND code_value < 100)))
           OR read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
),
later AS (
    SELECT l.patid, l.entry_date AS low_date,
           (SELECT min(t.entry_date) FROM records t
            WHERE t.patid = l.patid AND t.entry_date > l.entry_date AND t.code_value > 0
              AND t.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')) AS next_test_date,
           (SELECT min(c.entry_date) FROM consult_rows c
            WHERE c.patid = l.patid AND c.entry_date > l.entry_date) AS next_consultation_date
    FROM low_days l
)
SELECT patid, low_date, next_test_date,
       CASE WHEN next_test_date IS NOT NULL
            THEN (patid, next_test_date) IN (SELECT (patid, entry_date) FROM low_days) END AS next_test_low,
       next_consultation_date
FROM later
