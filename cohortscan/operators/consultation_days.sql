-- with: consultation
SELECT patid, entry_date FROM consult_days
