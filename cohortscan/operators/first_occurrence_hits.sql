-- with: codesets
SELECT DISTINCT r.patid, r.read_code, r.entry_date AS first_date
FROM records r
WHERE r.read_code IN (SELECT code FROM codesets WHERE codeset = 'DrugAllergy')
  AND r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
  AND NOT EXISTS (
      SELECT 1 FROM records e
      WHERE e.patid = r.patid AND e.read_code = r.read_code AND e.entry_date < r.entry_date)
