-- with: consultation
WITH days AS (SELECT patid, count(*) AS days FROM consult_days GROUP BY patid),
listed AS (SELECT DISTINCT patid, gpcode FROM patients WHERE gpcode IS NOT NULL),
ranked AS (
    SELECT l.gpcode, l.patid, d.days,
           row_number() OVER (PARTITION BY l.gpcode ORDER BY d.days DESC, l.patid) AS rk
    FROM listed l JOIN days d ON d.patid = l.patid
)
SELECT gpcode, CAST(rk AS INTEGER) AS rank, patid, CAST(days AS BIGINT) AS days FROM ranked WHERE rk <= 10
