-- with: codesets
SELECT codeset, code, label FROM codesets
