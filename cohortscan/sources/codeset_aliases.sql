-- with: codesets
SELECT codeset, substr(code, 1, 5) AS alias, min(code) AS source_code
FROM listed_codes l
WHERE length(code) = 7 AND suffix(code, '00')
  AND NOT EXISTS (SELECT 1 FROM listed_codes x WHERE x.codeset = l.codeset AND x.code = substr(l.code, 1, 5))
GROUP BY codeset, substr(code, 1, 5)
