WITH headers AS (
    SELECT file_name, list(column_name ORDER BY position) AS names
    FROM ({{normalise_headers}})
    GROUP BY file_name
), compared AS (
    SELECT *, {{extract_column_names}} AS expected FROM headers
)
SELECT file_name, len(names)::INT AS column_count,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '') AS missing,
    coalesce(array_to_string(list_sort([n FOR n IN names IF n NOT IN expected]), ','), '') AS extra,
    [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS reordered,
    missing = '' AND extra = '' AS conforms
FROM compared
