SELECT patid, count(*) AS rows,
       list_sort(coalesce(list(DISTINCT gpcode) FILTER (WHERE gpcode IS NOT NULL), [])) AS gpcodes,
       CAST(count(DISTINCT gpcode) AS INTEGER) AS practices
FROM patients GROUP BY patid HAVING count(*) > 1
