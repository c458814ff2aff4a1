-- with: extracts
WITH counts AS (
    SELECT m.rule, m.path, m.report_date,
           CAST((SELECT count(*) FROM extract_rows r WHERE r.path = m.path AND len(r.cells) > 2 AND len(r.cells) = len(r.headers)) AS BIGINT) AS rows,
           CAST((SELECT count(*) FROM extract_rows r WHERE r.path = m.path AND len(r.cells) > 2 AND len(r.cells) <> len(r.headers)) AS BIGINT) AS malformed,
           row_number() OVER (PARTITION BY m.rule ORDER BY m.report_date DESC NULLS LAST, m.path DESC) AS rk
    FROM extract_meta m
)
SELECT rule, path, report_date, rows, malformed FROM counts WHERE rk = 1
