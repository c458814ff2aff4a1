-- with: codesets, consultation, low_hb, reports
, rule_hits AS (
    SELECT 'repeat_consultations' AS rule, patid FROM trail_days WHERE n >= 3
    UNION ALL SELECT 'new_drug_allergy', patid FROM allergy_hits
    UNION ALL SELECT 'low_haemoglobin', patid FROM low_hb_hits
),
flagged AS (SELECT patid, list_sort(list(DISTINCT rule)) AS patient_rules FROM rule_hits GROUP BY patid),
listed AS (SELECT DISTINCT gpcode, patid FROM patients WHERE gpcode IS NOT NULL)
SELECT l.gpcode, r.patid, f.patient_rules, r.entry_date, r.read_code, r.rubric, r.code_value,
       list_filter([
           CASE WHEN (r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinLevel')
                      AND ((r.code_value > 0 AND r.code_value < 10) OR (r.code_value > 20 AND r.code_value < 100)))
                     OR r.read_code IN (SELECT code FROM codesets WHERE codeset = 'HaemoglobinVeryLow') THEN 'low_haemoglobin' END,
           CASE WHEN EXISTS (SELECT 1 FROM allergy_hits a WHERE a.patid = r.patid AND a.read_code = r.read_code
                             AND a.first_date = r.entry_date) THEN 'new_drug_allergy' END,
           CASE WHEN r.read_code = '~ENCT' AND lower(r.rubric) LIKE '%consultation%' AND r.rubric NOT LIKE 'Non%'
                     AND r.rubric NOT LIKE 'Third%'
                     AND EXISTS (SELECT 1 FROM trail_days t WHERE t.patid = r.patid AND t.entry_date = r.entry_date AND t.n >= 3)
                THEN 'repeat_consultations' END
       ], lambda x: x IS NOT NULL) AS hit_rules
FROM records r JOIN flagged f USING (patid) JOIN listed l USING (patid)
WHERE r.entry_date > DATE '2020-02-01' AND r.entry_date <= DATE '2020-05-01'
