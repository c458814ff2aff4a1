-- with: extracts
WITH base AS (
    SELECT rule, path, report_date, line_no, cells[2] AS practice_code,
           CASE WHEN regexp_matches(trim(cells[5]), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(cells[5]) AS BIGINT) END AS events
    FROM extract_rows
    WHERE len(cells) > 2 AND len(cells) = len(headers)
),
w AS (
    SELECT *,
           lag(report_date) OVER (PARTITION BY rule, practice_code ORDER BY report_date NULLS FIRST, path, line_no) AS prev_report_date,
           lag(events) OVER (PARTITION BY rule, practice_code ORDER BY report_date NULLS FIRST, path, line_no) AS prev_events
    FROM base
)
SELECT rule, practice_code, path, report_date, events, prev_report_date, prev_events,
       events - prev_events AS delta
FROM w
