-- with: codesets, consultation, low_hb, reports
, hits AS (
    SELECT 'repeat_consultations' AS rule, patid FROM trail_days WHERE n >= 3
    UNION ALL SELECT 'new_drug_allergy', patid FROM allergy_hits
    UNION ALL SELECT 'low_haemoglobin', patid FROM low_hb_hits
)
SELECT patid, list_sort(list(DISTINCT rule)) AS rules, CAST(count(DISTINCT rule) AS INTEGER) AS rule_count,
       count(*) AS hits
FROM hits GROUP BY patid HAVING count(DISTINCT rule) >= 2
