-- with: consultation
, marked AS (
    SELECT d.patid, d.entry_date,
           EXISTS (SELECT 1 FROM trail_days h WHERE h.patid = d.patid AND h.n >= 3
                   AND h.entry_date BETWEEN d.entry_date AND d.entry_date + 6) AS in_burst
    FROM consult_days d
),
totals AS (
    SELECT count(*) FILTER (WHERE in_burst) AS burst, count(*) FILTER (WHERE NOT in_burst) AS other FROM marked
),
coded AS (
    SELECT DISTINCT m.patid, m.entry_date, m.in_burst, r.read_code
    FROM marked m JOIN records r USING (patid, entry_date) WHERE r.read_code IS NOT NULL
),
counts AS (
    SELECT read_code, count(DISTINCT patid) FILTER (WHERE in_burst) AS burst_patients,
           count(*) FILTER (WHERE in_burst) AS burst_days, count(*) FILTER (WHERE NOT in_burst) AS other_days
    FROM coded GROUP BY read_code HAVING count(*) FILTER (WHERE in_burst) > 0
),
shares AS (
    SELECT c.*, burst_days / NULLIF(burst, 0) AS burst_share, other_days / NULLIF(other, 0) AS other_share FROM counts c, totals
)
SELECT *, burst_share / NULLIF(other_share, 0) AS ratio FROM shares
