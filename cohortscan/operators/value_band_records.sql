-- with: codesets
SELECT patid, entry_date, read_code, code_value,
       CASE WHEN code_value > 0 AND code_value < 10 THEN '(0,10)' ELSE '(20,100)' END AS band
FROM records
WHERE read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
  AND ((code_value > 0 AND code_value < 10) OR (code_value > 20 AND code_value < 100))
