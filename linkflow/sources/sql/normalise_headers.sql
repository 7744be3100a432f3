WITH spelled AS (
    SELECT file_name, position, cell AS raw_name,
        regexp_replace(cell, '([A-Z])([A-Z][a-z])', '\1_\2', 'g') AS after_capitals,
        regexp_replace(after_capitals, '([a-z])([A-Z])', '\1_\2', 'g') AS after_humps,
        regexp_replace(after_humps, '[^A-Za-z0-9]+', '_', 'g') AS after_marks,
        coalesce(nullif(lower(trim(after_marks, '_')), ''), 'x') AS name
    FROM ({{file_cells}})
    WHERE record_no = 0
)
SELECT file_name, position, raw_name,
    name || coalesce(
        '_' || nullif(row_number() OVER (PARTITION BY file_name, name ORDER BY position), 1), ''
    ) AS column_name
FROM spelled
