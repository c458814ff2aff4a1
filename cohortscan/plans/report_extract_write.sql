-- with: codesets, consultation, low_hb, reports
, cells AS (
    SELECT 'repeat_consultations' AS rule, row_number() OVER (ORDER BY gpcode) + 2 AS line_no,
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR),
            CAST(events_3 AS VARCHAR), CAST(patients_3 AS VARCHAR), CAST(events_4 AS VARCHAR), CAST(patients_4 AS VARCHAR),
            CAST(events_5 AS VARCHAR), CAST(patients_5 AS VARCHAR), CAST(events_6 AS VARCHAR), CAST(patients_6 AS VARCHAR),
            CAST(events_7 AS VARCHAR), CAST(patients_7 AS VARCHAR)] AS c
    FROM burst_report
    UNION ALL
    SELECT 'new_drug_allergy', row_number() OVER (ORDER BY details_id, gpcode) + 2,
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR), CAST(events AS VARCHAR), CAST(patients AS VARCHAR)]
    FROM allergy_report
    UNION ALL
    SELECT 'low_haemoglobin', row_number() OVER (ORDER BY details_id, gpcode) + 2,
           [ehr, gpcode, practice_name, CAST(practice_list_size AS VARCHAR), CAST(events AS VARCHAR), CAST(patients AS VARCHAR)]
    FROM low_hb_report
),
heads AS (
    SELECT * FROM (VALUES
        ('repeat_consultations', 'ehr,gpcode,practice_name,practice_list_size,events_3,patients_3,events_4,patients_4,events_5,patients_5,events_6,patients_6,events_7,patients_7'),
        ('new_drug_allergy', 'ehr,gpcode,practice_name,practice_list_size,events,patients'),
        ('low_haemoglobin', 'ehr,gpcode,practice_name,practice_list_size,events,patients')) h(rule, header)
)
SELECT rule, 1 AS line_no, 'Report date: 2020-05-01' AS line FROM heads
UNION ALL
SELECT rule, 2, header FROM heads
UNION ALL
SELECT rule, CAST(line_no AS INTEGER),
       array_to_string(list_transform(c, lambda x:
           CASE WHEN x IS NULL THEN ''
                WHEN strpos(x, ',') > 0 OR strpos(x, '"') > 0 THEN '"' || replace(x, '"', '""') || '"'
                ELSE x END), ',')
FROM cells
