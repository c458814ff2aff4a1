-- with: codesets, consultation, low_hb, reports
, rows AS (
    SELECT gpcode, ehr, practice_name, practice_list_size, events_3 AS events, patients_3 AS patients, 3 AS o, 'b' AS r FROM burst_report
    UNION ALL SELECT gpcode, ehr, practice_name, practice_list_size, events, patients, 1, 'a' FROM allergy_report
    UNION ALL SELECT gpcode, ehr, practice_name, practice_list_size, events, patients, 2, 'h' FROM low_hb_report
)
SELECT gpcode,
       arg_min({'e': ehr, 'n': practice_name, 's': practice_list_size}, o).e AS ehr,
       arg_min({'e': ehr, 'n': practice_name, 's': practice_list_size}, o).n AS practice_name,
       arg_min({'e': ehr, 'n': practice_name, 's': practice_list_size}, o).s AS practice_list_size,
       CAST(coalesce(max(events) FILTER (WHERE r = 'b'), 0) AS BIGINT) AS burst_events,
       CAST(coalesce(max(patients) FILTER (WHERE r = 'b'), 0) AS BIGINT) AS burst_patients,
       CAST(coalesce(max(events) FILTER (WHERE r = 'a'), 0) AS BIGINT) AS allergy_events,
       CAST(coalesce(max(patients) FILTER (WHERE r = 'a'), 0) AS BIGINT) AS allergy_patients,
       CAST(coalesce(max(events) FILTER (WHERE r = 'h'), 0) AS BIGINT) AS haemoglobin_events,
       CAST(coalesce(max(patients) FILTER (WHERE r = 'h'), 0) AS BIGINT) AS haemoglobin_patients
FROM rows GROUP BY gpcode
