WITH widths AS (
    SELECT file_name, record_no, count(*)::INT AS cells FROM ({{file_cells}}) GROUP BY ALL
), headers AS (
    SELECT file_name, cells AS header_cells FROM widths WHERE record_no = 0
)
SELECT file_name, record_no, cells, header_cells,
    CASE WHEN cells < header_cells THEN 'short' ELSE 'long' END AS problem, call_number
FROM widths JOIN headers USING (file_name) JOIN ({{read_extract_files}}) USING (file_name, record_no)
WHERE cells <> header_cells
