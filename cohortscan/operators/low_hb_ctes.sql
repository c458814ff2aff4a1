low_hb_hits AS (
    SELECT r.patid, r.entry_date, r.read_code, r.code_value
    FROM records r
    WHERE r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
      AND ((r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
            AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
           OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow'))
)
