-- with: codesets
SELECT c.codeset, r.patid, r.entry_date, r.read_code, r.code_value
FROM records r JOIN codesets c ON c.code = r.read_code
