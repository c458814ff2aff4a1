-- with: codesets
SELECT file_name, line_no, code, label FROM code_lines
