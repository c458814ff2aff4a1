SELECT patid, entry_date, read_code, rubric, code_value, count(*) AS copies, count(DISTINCT loaded_at) AS loads
FROM records
GROUP BY patid, entry_date, read_code, rubric, code_value
HAVING count(*) > 1
