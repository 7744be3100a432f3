-- The extract files with the day that starts each name.
SELECT *,
    CASE WHEN regexp_matches(file_name, '^\d{4}-\d\d-\d\d') AND file_name NOT LIKE '0000%'
        THEN TRY_CAST(file_name[:10] AS DATE) END AS file_date
FROM extract_files
