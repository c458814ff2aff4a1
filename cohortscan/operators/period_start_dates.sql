SELECT report_date,
       CAST(date_trunc('month', report_date) - INTERVAL 3 MONTH + INTERVAL (day(report_date) - 1) DAY AS DATE) AS period_start
FROM (SELECT DISTINCT entry_date AS report_date FROM records WHERE entry_date IS NOT NULL)
