-- with: codesets
SELECT code, bool_or(codeset = 'HaemoglobinLevel') AS is_measured, bool_or(codeset = 'HaemoglobinVeryLow') AS is_flagged
FROM codesets WHERE codeset IN ('HaemoglobinLevel', 'HaemoglobinVeryLow')
GROUP BY code
