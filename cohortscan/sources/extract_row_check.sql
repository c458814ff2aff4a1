-- with: extracts
SELECT path, CAST(NULL AS INTEGER) AS line_no, 'short_file' AS reason,
       CAST(NULL AS INTEGER) AS cells, CAST(NULL AS INTEGER) AS header_cells
FROM extract_files WHERE length(content) < 10
UNION ALL
SELECT path, line_no,
       CASE WHEN len(cells) <= 2 THEN 'fragment' ELSE 'width_mismatch' END,
       CAST(len(cells) AS INTEGER), CAST(len(headers) AS INTEGER)
FROM extract_rows
WHERE len(cells) <= 2 OR len(cells) <> len(headers)
