-- with: codesets
WITH members AS (
    SELECT c.codeset, r.read_code, r.patid FROM records r JOIN codesets c ON c.code = r.read_code
),
listed AS (SELECT codeset, count(DISTINCT code) AS codes FROM codesets GROUP BY codeset)
SELECT l.codeset, CAST(l.codes AS BIGINT) AS codes,
       CAST((SELECT count(DISTINCT read_code) FROM members m WHERE m.codeset = l.codeset) AS BIGINT) AS codes_seen,
       CAST(l.codes - (SELECT count(DISTINCT read_code) FROM members m WHERE m.codeset = l.codeset) AS BIGINT) AS codes_never_seen,
       CAST((SELECT count(*) FROM members m WHERE m.codeset = l.codeset) AS BIGINT) AS records,
       CAST((SELECT count(DISTINCT patid) FROM members m WHERE m.codeset = l.codeset) AS BIGINT) AS patients
FROM listed l
