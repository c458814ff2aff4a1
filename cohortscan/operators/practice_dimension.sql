SELECT d.practice_id, d.practice_name, d.ehr, s.practice_list_size
FROM practice_details d LEFT JOIN practice_list_sizes s ON s.practice_id = d.practice_id
