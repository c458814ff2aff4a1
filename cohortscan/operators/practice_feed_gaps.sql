WITH loads AS (
    SELECT DISTINCT d.practice_id, CAST(r.loaded_at AS DATE) AS load_day
    FROM practice_details d
    JOIN patients p ON rtrim(strip_accents(lower(p.gpcode))) = rtrim(strip_accents(lower(d.practice_id)))
    JOIN records r ON r.patid = p.patid
),
steps AS (
    SELECT practice_id, load_day, lead(load_day) OVER (PARTITION BY practice_id ORDER BY load_day) - load_day AS gap FROM loads
),
longest AS (
    SELECT practice_id, gap, load_day, row_number() OVER (PARTITION BY practice_id ORDER BY gap DESC, load_day) AS place
    FROM steps WHERE gap IS NOT NULL
)
SELECT d.practice_id, count(l.load_day) AS load_days, min(l.load_day) AS first_load, max(l.load_day) AS last_load,
       any_value(g.gap) AS longest_gap, any_value(g.load_day) AS gap_start,
       (SELECT CAST(max(loaded_at) AS DATE) FROM records) - max(l.load_day) AS silent_days
FROM practice_details d
LEFT JOIN loads l USING (practice_id)
LEFT JOIN longest g ON g.practice_id = d.practice_id AND g.place = 1
GROUP BY d.practice_id
