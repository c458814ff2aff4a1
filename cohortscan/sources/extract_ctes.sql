extract_parsed AS (
    SELECT path,
           regexp_replace(regexp_extract(path, '[^/]*$'), '^trigger-[0-9][0-9][0-9]-', '') AS base,
           string_split(replace(content, chr(13), ''), chr(10)) AS lines
    FROM extract_files
    WHERE length(content) >= 10
),
extract_meta AS (
    SELECT path,
           split_part(base, '.', 1) AS rule,
           TRY_CAST(trim(CASE WHEN strpos(lines[1], ':') > 0 THEN substr(lines[1], strpos(lines[1], ':') + 1) END) AS DATE) AS report_date,
           list_transform(string_split(lines[2], ','), lambda h: trim(h)) AS headers,
           lines
    FROM extract_parsed
),
extract_body AS (
    SELECT path, rule, report_date, headers,
           CAST(unnest(range(3, len(lines) + 1)) AS INTEGER) AS line_no,
           unnest(lines[3:]) AS line
    FROM extract_meta
),
extract_rows AS (
    SELECT path, rule, report_date, headers, line_no, string_split(line, ',') AS cells
    FROM extract_body
)
