-- with: extracts
SELECT path, rule, report_date, line_no AS row_no, headers[i] AS "column", cells[i] AS value
FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM extract_rows
      WHERE len(cells) > 2 AND len(cells) = len(headers))
