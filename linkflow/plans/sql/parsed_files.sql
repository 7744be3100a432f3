-- The two common table expressions that describe the contents of all extract files.
file_records AS ({{typed_file_records}}), header_names AS ({{normalise_headers}})
