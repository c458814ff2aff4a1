-- with: codesets, consultation, low_hb, reports
SELECT ehr, gpcode, practice_name, practice_list_size, events, patients FROM allergy_report
ORDER BY details_id, gpcode
