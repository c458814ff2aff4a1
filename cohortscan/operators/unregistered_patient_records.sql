SELECT patid, count(*) AS rows, min(entry_date) AS first_date, max(entry_date) AS last_date
FROM records r
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patid = r.patid)
GROUP BY patid
