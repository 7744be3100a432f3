-- The records of all extract files, typed and keyed.
WITH records AS ({{read_extract_files}})
FROM ({{typed_records}})
