-- with: codesets, consultation, low_hb, reports
SELECT * FROM burst_report ORDER BY gpcode
