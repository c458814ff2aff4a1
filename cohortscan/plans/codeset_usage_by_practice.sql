-- with: codesets
SELECT c.codeset, p.gpcode, count(*) AS records, count(DISTINCT r.patid) AS patients
FROM records r JOIN codesets c ON c.code = r.read_code JOIN patients p ON p.patid = r.patid
WHERE r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
GROUP BY c.codeset, p.gpcode
