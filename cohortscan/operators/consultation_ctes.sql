consult_rows AS (
    SELECT * FROM records
    WHERE read_code = '~ENCT' AND lower(rubric) LIKE '%consultation%'
      AND rubric NOT LIKE 'Non%' AND rubric NOT LIKE 'Third%'
),
consult_days AS (
    SELECT DISTINCT patid, entry_date FROM consult_rows
    WHERE entry_date > DATE '2020-02-01' AND entry_date <= DATE '2020-05-01'
),
day_pairs AS (
    SELECT a.patid, a.entry_date AS earlier_date, b.entry_date AS later_date
    FROM consult_days a JOIN consult_days b
      ON a.patid = b.patid AND a.entry_date < b.entry_date AND a.entry_date >= b.entry_date - 6
),
trail_days AS (
    SELECT d.patid, d.entry_date, CAST(1 + count(p.earlier_date) AS BIGINT) AS n
    FROM consult_days d LEFT JOIN day_pairs p ON p.patid = d.patid AND p.later_date = d.entry_date
    GROUP BY d.patid, d.entry_date
),
levels AS (
    SELECT patid,
           CAST(count(*) FILTER (WHERE n >= 3) AS BIGINT) AS h_3,
           CAST(count(*) FILTER (WHERE n >= 4) AS BIGINT) AS h_4,
           CAST(count(*) FILTER (WHERE n >= 5) AS BIGINT) AS h_5,
           CAST(count(*) FILTER (WHERE n >= 6) AS BIGINT) AS h_6,
           CAST(count(*) FILTER (WHERE n >= 7) AS BIGINT) AS h_7
    FROM trail_days GROUP BY patid HAVING count(*) FILTER (WHERE n >= 3) > 0
)
