WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY patid, entry_date, read_code, rubric, code_value, loaded_at) AS copy
    FROM records
),
fails AS (
    SELECT 'null_entry_date' AS reason, patid FROM numbered WHERE entry_date IS NULL
    UNION ALL SELECT 'placeholder_date', patid FROM numbered WHERE entry_date < DATE '1901-01-01'
    UNION ALL SELECT 'future_date', patid FROM numbered WHERE entry_date > CAST(loaded_at AS DATE)
    UNION ALL SELECT 'null_read_code', patid FROM numbered WHERE read_code IS NULL
    UNION ALL SELECT 'unregistered_patient', patid FROM numbered WHERE patid NOT IN (SELECT patid FROM patients)
    UNION ALL SELECT 'repeated_row', patid FROM numbered WHERE copy > 1
)
SELECT k.reason, CAST(count(f.patid) AS BIGINT) AS rows, CAST(count(DISTINCT f.patid) AS BIGINT) AS patients
FROM (VALUES ('null_entry_date'), ('placeholder_date'), ('future_date'), ('null_read_code'),
             ('unregistered_patient'), ('repeated_row')) k(reason)
LEFT JOIN fails f ON f.reason = k.reason
GROUP BY k.reason
