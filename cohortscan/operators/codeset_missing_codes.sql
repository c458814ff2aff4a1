-- with: codesets
, documents AS (
    SELECT file_name,
           array_to_string(list_transform(
               list_filter(string_split(regexp_replace(regexp_replace(split_part(file_name, '.', 1), '-meta$', ''), 'trigger-', ''), '-'), lambda p: p <> ''),
               lambda p: upper(substr(p, 1, 1)) || substr(p, 2)), '') AS codeset,
           from_json(content, '{"includeTerms": ["VARCHAR"], "excludeTerms": ["VARCHAR"]}') AS terms
    FROM codeset_files WHERE strpos(file_name, '.json') > 0
),
patterns AS (
    SELECT file_name, codeset,
           list_transform(list_filter(terms.includeTerms, lambda t: t <> ''), lambda t: replace(regexp_escape(t), '\*', '\S*')) AS include,
           list_transform(list_filter(terms.excludeTerms, lambda t: t <> ''), lambda t: replace(regexp_escape(t), '\*', '\S*')) AS exclude
    FROM documents
),
found AS (
    SELECT DISTINCT d.codeset, r.read_code, r.rubric, r.patid, r.row_no
    FROM (SELECT *, row_number() OVER () AS row_no FROM records) r JOIN patterns d
      ON len(list_filter(d.include, lambda t: regexp_matches(r.rubric, t, 'i'))) > 0
     AND len(list_filter(d.exclude, lambda t: regexp_matches(r.rubric, t, 'i'))) = 0
    WHERE r.read_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM codesets c WHERE c.codeset = d.codeset AND c.code = r.read_code)
),
texts AS (
    SELECT codeset, read_code, rubric,
           row_number() OVER (PARTITION BY codeset, read_code ORDER BY count(*) DESC, rubric) AS place
    FROM found GROUP BY codeset, read_code, rubric
)
SELECT f.codeset, f.read_code, t.rubric, count(*) AS rows, count(DISTINCT f.patid) AS patients
FROM found f JOIN texts t ON t.codeset = f.codeset AND t.read_code = f.read_code AND t.place = 1
GROUP BY f.codeset, f.read_code, t.rubric
