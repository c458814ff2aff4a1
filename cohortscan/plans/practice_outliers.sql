-- with: codesets, consultation, low_hb, reports
, flagged_patients AS (
    SELECT DISTINCT 'repeat_consultations' AS rule, patid FROM trail_days WHERE n >= 3
    UNION ALL SELECT DISTINCT 'new_drug_allergy', patid FROM allergy_hits
    UNION ALL SELECT DISTINCT 'low_haemoglobin', patid FROM low_hb_hits
),
counted AS (
    SELECT r.rule, s.practice_id, s.practice_list_size,
           (SELECT count(DISTINCT f.patid) FROM flagged_patients f JOIN patients p USING (patid)
            WHERE f.rule = r.rule
              AND rtrim(strip_accents(lower(p.gpcode))) = rtrim(strip_accents(lower(s.practice_id)))) AS flagged
    FROM practice_list_sizes s, (VALUES ('repeat_consultations'), ('new_drug_allergy'), ('low_haemoglobin')) r(rule)
    WHERE s.practice_list_size > 0
),
rated AS (
    SELECT *, flagged / practice_list_size AS rate,
           sum(flagged) OVER (PARTITION BY rule) / sum(practice_list_size) OVER (PARTITION BY rule) AS overall_rate
    FROM counted
),
scored AS (
    SELECT *, CASE WHEN overall_rate > 0 AND overall_rate < 1
                   THEN (rate - overall_rate) / sqrt(overall_rate * (1 - overall_rate) / practice_list_size) END AS z
    FROM rated
)
SELECT *, CASE WHEN z > 3 THEN 'high' WHEN z < -3 THEN 'low' ELSE 'none' END AS outlier FROM scored
