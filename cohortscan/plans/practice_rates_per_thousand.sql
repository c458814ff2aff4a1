-- with: codesets, consultation, low_hb, reports
SELECT gpcode, practice_list_size, events, patients,
       CASE WHEN practice_list_size <> 0 THEN events * 1000.0 / practice_list_size END AS events_per_1000,
       CASE WHEN practice_list_size <> 0 THEN patients * 1000.0 / practice_list_size END AS patients_per_1000
FROM low_hb_report
