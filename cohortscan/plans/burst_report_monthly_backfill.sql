-- with: codesets, consultation, backfill
, bdays AS (
    SELECT DISTINCT p.report_date, c.patid, c.entry_date
    FROM consult_rows c JOIN report_periods p ON c.entry_date > p.start AND c.entry_date <= p.report_date
),
btrail AS (
    SELECT d.report_date, d.patid, d.entry_date, count(*) AS n
    FROM bdays d JOIN bdays e
      ON e.report_date = d.report_date AND e.patid = d.patid
     AND e.entry_date <= d.entry_date AND e.entry_date >= d.entry_date - 6
    GROUP BY d.report_date, d.patid, d.entry_date
),
blevels AS (
    SELECT report_date, patid,
           count(*) FILTER (WHERE n >= 3) AS h_3, count(*) FILTER (WHERE n >= 4) AS h_4,
           count(*) FILTER (WHERE n >= 5) AS h_5, count(*) FILTER (WHERE n >= 6) AS h_6,
           count(*) FILTER (WHERE n >= 7) AS h_7
    FROM btrail GROUP BY report_date, patid HAVING count(*) FILTER (WHERE n >= 3) > 0
),
bcounts AS (
    SELECT l.report_date, p.gpcode,
           sum(h_3) AS e3, count(*) FILTER (WHERE h_3 > 0) AS p3, sum(h_4) AS e4, count(*) FILTER (WHERE h_4 > 0) AS p4,
           sum(h_5) AS e5, count(*) FILTER (WHERE h_5 > 0) AS p5, sum(h_6) AS e6, count(*) FILTER (WHERE h_6 > 0) AS p6,
           sum(h_7) AS e7, count(*) FILTER (WHERE h_7 > 0) AS p7
    FROM blevels l JOIN patients p ON p.patid = l.patid
    WHERE p.gpcode IS NOT NULL
    GROUP BY l.report_date, p.gpcode
)
SELECT c.report_date, d.ehr, c.gpcode, d.practice_name, s.practice_list_size,
       CAST(e3 AS BIGINT) AS events_3, CAST(p3 AS BIGINT) AS patients_3,
       CAST(e4 AS BIGINT) AS events_4, CAST(p4 AS BIGINT) AS patients_4,
       CAST(e5 AS BIGINT) AS events_5, CAST(p5 AS BIGINT) AS patients_5,
       CAST(e6 AS BIGINT) AS events_6, CAST(p6 AS BIGINT) AS patients_6,
       CAST(e7 AS BIGINT) AS events_7, CAST(p7 AS BIGINT) AS patients_7
FROM bcounts c
JOIN practice_details d ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
JOIN practice_list_sizes s ON rtrim(strip_accents(lower(s.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
WHERE e3 > 0
