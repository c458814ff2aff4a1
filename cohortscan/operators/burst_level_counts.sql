-- with: consultation
SELECT p.gpcode,
       CAST(sum(h_3) AS BIGINT) AS events_3, CAST(count(*) FILTER (WHERE h_3 > 0) AS BIGINT) AS patients_3,
       CAST(sum(h_4) AS BIGINT) AS events_4, CAST(count(*) FILTER (WHERE h_4 > 0) AS BIGINT) AS patients_4,
       CAST(sum(h_5) AS BIGINT) AS events_5, CAST(count(*) FILTER (WHERE h_5 > 0) AS BIGINT) AS patients_5,
       CAST(sum(h_6) AS BIGINT) AS events_6, CAST(count(*) FILTER (WHERE h_6 > 0) AS BIGINT) AS patients_6,
       CAST(sum(h_7) AS BIGINT) AS events_7, CAST(count(*) FILTER (WHERE h_7 > 0) AS BIGINT) AS patients_7
FROM levels l JOIN patients p ON p.patid = l.patid
GROUP BY p.gpcode
