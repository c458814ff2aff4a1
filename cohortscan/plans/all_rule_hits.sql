-- with: codesets, consultation, low_hb, reports
SELECT 'repeat_consultations' AS rule, patid, entry_date AS hit_date, '~ENCT' AS read_code FROM trail_days WHERE n >= 3
UNION ALL SELECT 'new_drug_allergy', patid, first_date, read_code FROM allergy_hits
UNION ALL SELECT 'low_haemoglobin', patid, entry_date, read_code FROM low_hb_hits
