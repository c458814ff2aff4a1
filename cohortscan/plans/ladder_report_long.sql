-- with: codesets, consultation, low_hb, reports
SELECT ehr, gpcode, practice_name, practice_list_size, level, events, patients
FROM suite WHERE rule = 'repeat_consultations'
