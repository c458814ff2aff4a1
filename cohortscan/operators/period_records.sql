SELECT patid, entry_date, read_code, rubric, code_value, loaded_at FROM records
WHERE entry_date > DATE '2020-02-01' AND entry_date <= DATE '2020-05-01'
