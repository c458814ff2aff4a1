-- with: codesets
SELECT file_name, codeset FROM code_names
