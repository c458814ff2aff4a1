SELECT d.practice_id, d.practice_name,
       (SELECT arg_min(s.practice_list_size, s.practice_id) FROM practice_list_sizes s
        WHERE rtrim(strip_accents(lower(s.practice_id))) = rtrim(strip_accents(lower(d.practice_id)))) AS folded_size
FROM practice_details d
WHERE NOT EXISTS (SELECT 1 FROM practice_list_sizes x WHERE x.practice_id = d.practice_id)
