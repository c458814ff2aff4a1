-- with: codesets, consultation, low_hb, reports
SELECT * FROM suite
