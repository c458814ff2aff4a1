WITH codes AS (SELECT gpcode, count(*) AS patient_rows FROM patients WHERE gpcode IS NOT NULL GROUP BY gpcode)
SELECT c.gpcode, d.practice_id, d.practice_name, d.ehr, c.patient_rows
FROM codes c LEFT JOIN practice_details d
  ON rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))
