-- with: consultation
SELECT patid, CAST(count(*) AS BIGINT) AS days, min(entry_date) AS first_day, max(entry_date) AS last_day,
       max(n) AS max_n
FROM trail_days GROUP BY patid
