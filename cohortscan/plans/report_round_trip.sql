-- with: codesets, consultation, low_hb, reports
, cells AS (
    SELECT 'repeat_consultations' AS rule, gpcode,
           ['ehr', 'gpcode', 'practice_name', 'practice_list_size', 'events_3', 'patients_3', 'events_4', 'patients_4',
            'events_5', 'patients_5', 'events_6', 'patients_6', 'events_7', 'patients_7'] AS names,
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR),
            CAST(events_3 AS VARCHAR), CAST(patients_3 AS VARCHAR), CAST(events_4 AS VARCHAR), CAST(patients_4 AS VARCHAR),
            CAST(events_5 AS VARCHAR), CAST(patients_5 AS VARCHAR), CAST(events_6 AS VARCHAR), CAST(patients_6 AS VARCHAR),
            CAST(events_7 AS VARCHAR), CAST(patients_7 AS VARCHAR)] AS vals
    FROM burst_report
    UNION ALL
    SELECT 'new_drug_allergy', gpcode,
           ['ehr', 'gpcode', 'practice_name', 'practice_list_size', 'events', 'patients'],
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR), CAST(events AS VARCHAR), CAST(patients AS VARCHAR)]
    FROM allergy_report
    UNION ALL
    SELECT 'low_haemoglobin', gpcode,
           ['ehr', 'gpcode', 'practice_name', 'practice_list_size', 'events', 'patients'],
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR), CAST(events AS VARCHAR), CAST(patients AS VARCHAR)]
    FROM low_hb_report
)
SELECT rule, gpcode, unnest(names) AS "column", coalesce(unnest(vals), '') AS value FROM cells
