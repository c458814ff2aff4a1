-- with: consultation
SELECT patid, h_3, h_4, h_5, h_6, h_7 FROM levels
