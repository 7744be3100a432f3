WITH named AS (
    SELECT file_name, record_no, column_name, nullif(nullif(cell, ''), 'NA') AS cell
    FROM ({{file_cells}}) JOIN ({{normalise_headers}}) USING (file_name, position)
    WHERE record_no > 0
)
FROM named PIVOT (min(cell) FOR column_name IN ({{extract_columns}}) GROUP BY file_name, record_no)
