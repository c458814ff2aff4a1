SELECT patid, entry_date, read_code, rubric, code_value, loaded_at,
       CAST(date_trunc('month', entry_date) AS DATE) AS entry_month
FROM records
