code_file_lines AS (
    SELECT file_name,
           unnest(string_split(replace(content, chr(13), ''), chr(10))) AS line,
           unnest(range(1, len(string_split(replace(content, chr(13), ''), chr(10))) + 1)) AS line_no
    FROM codeset_files
    WHERE strpos(file_name, '.json') = 0
),
code_lines AS (
    SELECT file_name,
           CAST(line_no AS INTEGER) AS line_no,
           split_part(line, chr(9), 1) AS code,
           NULLIF(split_part(line, chr(9), 2), '') AS label
    FROM code_file_lines
    WHERE split_part(line, chr(9), 1) <> ''
),
code_names AS (
    SELECT file_name,
           array_to_string(
               list_transform(
                   list_filter(string_split(regexp_replace(split_part(file_name, '.', 1), 'trigger-', ''), '-'),
                               lambda p: p <> ''),
                   lambda p: upper(substr(p, 1, 1)) || substr(p, 2)),
               '') AS codeset
    FROM codeset_files
    WHERE strpos(file_name, '.json') = 0
),
listed_codes AS (
    SELECT n.codeset, l.code, l.label FROM code_lines l JOIN code_names n USING (file_name)
),
codesets AS (
    SELECT codeset, code, min(label) AS label
    FROM (
        SELECT codeset, code, label FROM listed_codes
        UNION ALL
        SELECT codeset, substr(code, 1, 5), NULL FROM listed_codes
        WHERE length(code) = 7 AND suffix(code, '00')
    )
    GROUP BY codeset, code
)
