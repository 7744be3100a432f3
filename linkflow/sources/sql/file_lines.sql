-- Every line of every extract file, numbered. A carriage return stays at the end of its line.
SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT file_name, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM extract_files
)
