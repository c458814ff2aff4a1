report_periods AS (
    SELECT CAST(d AS DATE) AS report_date,
           CAST(date_trunc('month', CAST(d AS DATE)) - INTERVAL 3 MONTH + INTERVAL (day(CAST(d AS DATE)) - 1) DAY AS DATE) AS start
    FROM generate_series(TIMESTAMP '2016-04-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) t(d)
),
details_sizes AS (
    SELECT d.practice_id, d.practice_name, d.ehr, s.practice_list_size
    FROM practice_details d LEFT JOIN practice_list_sizes s ON s.practice_id = d.practice_id
)
