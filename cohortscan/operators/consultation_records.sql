-- with: consultation
SELECT patid, entry_date, read_code, rubric, code_value, loaded_at FROM consult_rows
