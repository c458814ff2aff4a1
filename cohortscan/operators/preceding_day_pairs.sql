-- with: consultation
SELECT patid, earlier_date, later_date FROM day_pairs
