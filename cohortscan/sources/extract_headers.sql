-- with: extracts
SELECT path, rule, report_date, headers,
       CAST((SELECT count(*) FROM extract_rows r WHERE r.path = m.path AND len(r.cells) > 2) AS BIGINT) AS data_rows
FROM extract_meta m
