WITH codes AS (SELECT gpcode, count(*) AS patient_rows FROM patients GROUP BY gpcode)
SELECT c.gpcode,
       CASE WHEN c.gpcode IS NULL THEN 'none'
            WHEN EXISTS (SELECT 1 FROM practice_details d WHERE d.practice_id = c.gpcode) THEN 'exact'
            WHEN EXISTS (SELECT 1 FROM practice_details d
                         WHERE rtrim(strip_accents(lower(d.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))) THEN 'folded'
            ELSE 'none' END AS details_match,
       CASE WHEN c.gpcode IS NULL THEN 'none'
            WHEN EXISTS (SELECT 1 FROM practice_list_sizes s WHERE s.practice_id = c.gpcode) THEN 'exact'
            WHEN EXISTS (SELECT 1 FROM practice_list_sizes s
                         WHERE rtrim(strip_accents(lower(s.practice_id))) = rtrim(strip_accents(lower(c.gpcode)))) THEN 'folded'
            ELSE 'none' END AS size_match,
       c.patient_rows
FROM codes c
